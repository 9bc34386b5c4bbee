SELECT id_votacao, id_deputado, tipo_voto, data_registro_voto FROM silver_votes
