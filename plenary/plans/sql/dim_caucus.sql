SELECT id_frente, nome_frente, id_legislatura FROM silver_caucuses
