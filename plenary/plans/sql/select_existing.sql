SELECT id, nome, siglaUf, email FROM deputados
