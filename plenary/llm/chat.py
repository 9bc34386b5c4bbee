"""Chat records of several layouts as one marked-up training text each.

The layout of a record is recognised by the hash of the nested field paths
that it fills; each known hash stands for a declared way to list the turns.
A null field, an empty list and an empty ``input`` are not filled, and other columns do not count.
A record that fills several layouts has the turns of the first in ``LAYOUTS``.

In the training text a turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Only marks start with ``<|``: inside roles and texts a backslash goes between
the two characters, after any backslashes that already stand there, and is
taken out again on reading. Null roles and texts count as empty; a record
that fills no known layout has no turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
MARKED = r"<(\\*)\|"
ESCAPED = r"<\\(\\*)\|"

#: Role names of other layouts and the canonical ones.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _listed(field: str, role: str, text: str):
    return lambda: F.transform(F.col(field), lambda m: _turn(m[role], m[text]))


def _said(*fields: tuple[str, str]):
    """One turn per pair of role and field."""
    return lambda: F.array(*(_turn(F.lit(role), F.col(field)) for role, field in fields))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


#: Filled field paths, in order, and the turns they hold.
LAYOUTS = {
    ("messages[].content", "messages[].role"): _listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): _listed("conversations", "from", "value"),
    ("input", "instruction", "output"): _said(("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ("instruction", "output"): _said(("user", "instruction"), ("assistant", "output")),
    ("completion", "prompt"): _said(("user", "prompt"), ("assistant", "completion")),
    ("prompt", "response"): _said(("user", "prompt"), ("assistant", "response")),
}


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """The paths of a schema's innermost fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: tuple[str, ...]) -> Column:
    """Hash of those of the paths that a record fills."""
    def filled(path: str) -> Column:
        field = path.split("[")[0]
        return F.size(field) > 0 if "[" in path else F.col(field) != "" if path == "input" else F.col(field).isNotNull()

    return F.xxhash64(F.concat_ws(",", *(F.when(filled(p), F.lit(p)) for p in paths)))


def turns(schema: StructType) -> Column:
    """The turns of records of any mix of layouts, an array of role and text."""
    there, found = {*field_paths(schema)}, F.array().cast("array<struct<role:string,text:string>>")
    for paths, listed in reversed(LAYOUTS.items()):
        if there.issuperset(paths):
            found = F.when(fingerprint(paths) == F.xxhash64(F.lit(",".join(paths))), listed()).otherwise(found)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(found, lambda t: t.withField("role", F.coalesce(names[t["role"]], t["role"])))


def gathered(rows: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one record of ``messages`` each.

    Rows that share a turn number stand in the order of role and text. Rows
    without a conversation id form one conversation.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda m: m.dropFields("turn")).alias("messages"))


def formatted(records: DataFrame) -> DataFrame:
    """Add ``segments``: the training text in pieces, each with ``loss``, true for what the model learns to say."""
    def pieces(t: Column) -> Column:
        return F.array(
            _piece(F.concat(F.lit(START), _escaped(t["role"]), F.lit(SEPARATOR))),
            _piece(_escaped(t["text"]), t["role"] == "assistant"),
            _piece(F.lit(END)),
        )

    return records.withColumn("segments", F.flatten(F.transform(turns(records.schema), pieces)))


def read_back(records: DataFrame) -> DataFrame:
    """Parse formatted records: adds ``formatted``, the whole text, ``turns`` found
    in it, and ``loss_text``, what lies under the loss mask."""
    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|im_sep\|>|<\|im_end\|>")
        return F.struct(_plain(fields[0]).alias("role"), _plain(fields[1]).alias("text"))

    learned = F.filter("segments", lambda s: s["loss"])
    return records.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")).withColumns({
        "turns": F.transform(F.filter(F.split("formatted", r"<\|im_start\|>"), lambda p: p != ""), turn),
        "loss_text": F.array_join(F.transform(learned, lambda s: _plain(s["text"])), ""),
    })


def _piece(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKED, r"<\\$1|")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, r"<$1|")
