"""One declarative spec per landed API entity.

A spec carries what conforming needs: the landed (bronze) schema, the rename
map, the nested struct fields to lift, the silver primary key, the temporal
columns and the silver output schema. The collector part (endpoint path,
parent entity, fixed request parameters) drives fan-out planning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

AUDIT_DDL = "_audit STRUCT<ingest_ts: STRING, endpoint: STRING, source_url: STRING>"


@dataclass(frozen=True)
class EntitySpec:
    name: str  # landed table / endpoint name
    silver: str  # silver table name
    bronze_ddl: str  # landed record schema, lineage included
    renames: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    silver_ddl: str  # silver output columns, in order
    timestamps: tuple[str, ...] = ()  # silver columns parsed as zone-less timestamps
    dates: tuple[str, ...] = ()  # silver columns parsed as dates
    lift: tuple[tuple[str, str, str], ...] = ()  # (struct, field, new name)
    path: str = ""  # API path; {id} is the parent id for child entities
    parent: str | None = None  # parent entity for fan-out children
    params: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    yearly: bool = False  # child requests repeated per year

    @property
    def bronze_schema(self) -> StructType:
        return StructType.fromDDL(self.bronze_ddl)

    @property
    def silver_schema(self) -> StructType:
        return StructType.fromDDL(self.silver_ddl)


PARTIES = EntitySpec(
    name="partidos",
    silver="silver_parties",
    bronze_ddl=f"id BIGINT, sigla STRING, nome STRING, uri STRING, {AUDIT_DDL}",
    renames=(("id", "id_partido"), ("sigla", "sigla_partido"), ("nome", "nome_partido")),
    key=("id_partido",),
    silver_ddl="id_partido BIGINT, sigla_partido STRING, nome_partido STRING, uri STRING",
    path="/partidos",
)

MEMBERS = EntitySpec(
    name="deputados",
    silver="silver_members",
    bronze_ddl=(
        "id BIGINT, nome STRING, siglaPartido STRING, siglaUf STRING, idLegislatura BIGINT, "
        f"urlFoto STRING, email STRING, uriPartido STRING, {AUDIT_DDL}"
    ),
    renames=(
        ("id", "id_deputado"),
        ("siglaPartido", "sigla_partido"),
        ("siglaUf", "sigla_uf"),
        ("idLegislatura", "id_legislatura"),
        ("urlFoto", "url_foto"),
    ),
    key=("id_deputado",),
    silver_ddl=(
        "id_deputado BIGINT, nome STRING, sigla_partido STRING, sigla_uf STRING, "
        "id_legislatura BIGINT, url_foto STRING, email STRING, uriPartido STRING"
    ),
    path="/deputados",
)

CAUCUSES = EntitySpec(
    name="frentes",
    silver="silver_caucuses",
    bronze_ddl=f"id BIGINT, titulo STRING, idLegislatura BIGINT, {AUDIT_DDL}",
    renames=(("id", "id_frente"), ("titulo", "nome_frente"), ("idLegislatura", "id_legislatura")),
    key=("id_frente",),
    silver_ddl="id_frente BIGINT, nome_frente STRING, id_legislatura BIGINT",
    path="/frentes",
)

CAUCUS_MEMBERS = EntitySpec(
    name="frente_membros",
    silver="silver_caucus_members",
    bronze_ddl=(
        "_parent_id BIGINT, id BIGINT, nome STRING, siglaPartido STRING, siglaUf STRING, "
        f"{AUDIT_DDL}"
    ),
    renames=(
        ("_parent_id", "id_frente"),
        ("id", "id_deputado"),
        ("nome", "nome_deputado"),
        ("siglaPartido", "sigla_partido"),
        ("siglaUf", "sigla_uf"),
    ),
    key=("id_frente", "id_deputado"),
    silver_ddl=(
        "id_frente BIGINT, id_deputado BIGINT, nome_deputado STRING, sigla_partido STRING, "
        "sigla_uf STRING"
    ),
    path="/frentes/{id}/membros",
    parent="frentes",
)

BODIES = EntitySpec(
    name="orgaos",
    silver="silver_bodies",
    bronze_ddl=(
        "id BIGINT, sigla STRING, nome STRING, codTipoOrgao BIGINT, tipoOrgao STRING, "
        f"dataInicio STRING, dataFim STRING, {AUDIT_DDL}"
    ),
    renames=(
        ("id", "id_orgao"),
        ("sigla", "sigla_orgao"),
        ("nome", "nome_orgao"),
        ("codTipoOrgao", "cod_tipo_orgao"),
        ("tipoOrgao", "tipo_orgao"),
        ("dataInicio", "data_inicio"),
        ("dataFim", "data_fim"),
    ),
    key=("id_orgao",),
    silver_ddl=(
        "id_orgao BIGINT, sigla_orgao STRING, nome_orgao STRING, cod_tipo_orgao BIGINT, "
        "tipo_orgao STRING, data_inicio DATE, data_fim DATE"
    ),
    dates=("data_inicio", "data_fim"),
    path="/orgaos",
)

EVENTS = EntitySpec(
    name="eventos",
    silver="silver_events",
    bronze_ddl=(
        "id BIGINT, dataHoraInicio STRING, dataHoraFim STRING, descricaoTipo STRING, "
        f"situacao STRING, orgaos ARRAY<STRUCT<id: BIGINT, sigla: STRING>>, {AUDIT_DDL}"
    ),
    renames=(
        ("id", "id_evento"),
        ("dataHoraInicio", "data_hora_inicio"),
        ("dataHoraFim", "data_hora_fim"),
        ("descricaoTipo", "descricao_tipo"),
    ),
    key=("id_evento",),
    silver_ddl=(
        "id_evento BIGINT, data_hora_inicio TIMESTAMP, data_hora_fim TIMESTAMP, "
        "descricao_tipo STRING, situacao STRING, orgaos ARRAY<STRUCT<id: BIGINT, sigla: STRING>>"
    ),
    timestamps=("data_hora_inicio", "data_hora_fim"),
    path="/eventos",
)

ATTENDANCE = EntitySpec(
    name="evento_deputados",
    silver="silver_attendance",
    bronze_ddl=f"_parent_id BIGINT, id BIGINT, siglaPartido STRING, siglaUf STRING, {AUDIT_DDL}",
    renames=(
        ("_parent_id", "id_evento"),
        ("id", "id_deputado"),
        ("siglaPartido", "sigla_partido"),
        ("siglaUf", "sigla_uf"),
    ),
    key=("id_evento", "id_deputado"),
    silver_ddl="id_evento BIGINT, id_deputado BIGINT, sigla_partido STRING, sigla_uf STRING",
    path="/eventos/{id}/deputados",
    parent="eventos",
)

BALLOTS = EntitySpec(
    name="votacoes",
    silver="silver_ballots",
    bronze_ddl=(
        f"id STRING, dataHoraRegistro STRING, siglaOrgao STRING, descricao STRING, {AUDIT_DDL}"
    ),
    renames=(("id", "id_votacao"), ("dataHoraRegistro", "data_hora_registro")),
    key=("id_votacao",),
    silver_ddl=(
        "id_votacao STRING, data_hora_registro TIMESTAMP, siglaOrgao STRING, descricao STRING"
    ),
    timestamps=("data_hora_registro",),
    path="/votacoes",
)

VOTES = EntitySpec(
    name="votacao_votos",
    silver="silver_votes",
    bronze_ddl=(
        "_parent_id STRING, tipoVoto STRING, dataRegistroVoto STRING, "
        "deputado_ STRUCT<id: BIGINT, nome: STRING, siglaPartido: STRING, siglaUf: STRING, "
        f"uri: STRING>, {AUDIT_DDL}"
    ),
    renames=(
        ("_parent_id", "id_votacao"),
        ("tipoVoto", "tipo_voto"),
        ("dataRegistroVoto", "data_registro_voto"),
    ),
    key=("id_votacao", "id_deputado"),
    silver_ddl=(
        "id_votacao STRING, id_deputado BIGINT, tipo_voto STRING, data_registro_voto TIMESTAMP, "
        "nome_deputado STRING, sigla_partido STRING, sigla_uf STRING"
    ),
    timestamps=("data_registro_voto",),
    lift=(
        ("deputado_", "id", "id_deputado"),
        ("deputado_", "nome", "nome_deputado"),
        ("deputado_", "siglaPartido", "sigla_partido"),
        ("deputado_", "siglaUf", "sigla_uf"),
    ),
    path="/votacoes/{id}/votos",
    parent="votacoes",
)

EXPENSES = EntitySpec(
    name="deputado_despesas",
    silver="silver_expenses",
    bronze_ddl=(
        "_parent_id BIGINT, ano INT, mes INT, tipoDespesa STRING, codDocumento STRING, "
        "tipoDocumento STRING, numDocumento STRING, valorDocumento DECIMAL(18,2), "
        "valorLiquido DECIMAL(18,2), valorGlosa DECIMAL(18,2), dataDocumento STRING, "
        f"nomeFornecedor STRING, cnpjCpfFornecedor STRING, urlDocumento STRING, {AUDIT_DDL}"
    ),
    renames=(
        ("_parent_id", "id_deputado"),
        ("tipoDespesa", "tipo_despesa"),
        ("codDocumento", "cod_documento"),
        ("valorDocumento", "valor_documento"),
        ("valorLiquido", "valor_liquido"),
        ("valorGlosa", "valor_glosa"),
        ("nomeFornecedor", "nome_fornecedor"),
        ("cnpjCpfFornecedor", "cnpj_fornecedor"),
        ("dataDocumento", "data_documento"),
    ),
    key=("id_deputado", "cod_documento"),
    silver_ddl=(
        "id_deputado BIGINT, ano INT, mes INT, tipo_despesa STRING, cod_documento STRING, "
        "tipoDocumento STRING, numDocumento STRING, valor_documento DECIMAL(18,2), "
        "valor_liquido DECIMAL(18,2), valor_glosa DECIMAL(18,2), data_documento TIMESTAMP, "
        "nome_fornecedor STRING, cnpj_fornecedor STRING, urlDocumento STRING"
    ),
    timestamps=("data_documento",),
    path="/deputados/{id}/despesas",
    parent="deputados",
    params=(("itens", "100"), ("ordem", "DESC"), ("ordenarPor", "ano")),
    yearly=True,
)

# Parents first, then children: the order in which a collection lands them.
ALL: tuple[EntitySpec, ...] = (
    PARTIES,
    MEMBERS,
    CAUCUSES,
    BODIES,
    EVENTS,
    BALLOTS,
    CAUCUS_MEMBERS,
    ATTENDANCE,
    VOTES,
    EXPENSES,
)

BY_NAME: dict[str, EntitySpec] = {e.name: e for e in ALL}
BY_SILVER: dict[str, EntitySpec] = {e.silver: e for e in ALL}
