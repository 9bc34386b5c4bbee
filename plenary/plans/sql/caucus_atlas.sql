-- Every membership with the member table's name, party and state and the caucus name.
SELECT cm.id_frente, cm.id_deputado, m.nome, m.sigla_partido, m.sigla_uf, c.nome_frente, c.id_legislatura
FROM silver_caucus_members cm
LEFT JOIN silver_members m ON m.id_deputado = cm.id_deputado
LEFT JOIN silver_caucuses c ON c.id_frente = cm.id_frente
