SELECT id_deputado, nome, sigla_partido, sigla_uf, id_legislatura, email FROM silver_members
