"""Secrets in text, also credentials that only their parts together give away.

Some finds speak for themselves: a value assigned to a password, an access key, a long
run of hex digits. Others are weak: a user name, an address or a random-looking token
alone is ordinary text. These become parts of a credential, and an interval join keeps
those that have a complementary part close by in the same block of lines. Everything is
built from Spark's own functions; documents are read once and only places are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlens.llm.tables import stored

#: Most code points between two parts of one credential.
REACH = 300


class Part(NamedTuple):
    pattern: str
    role: str
    weak: bool
    hint: str | None = None


_SET = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = rf"(?i:password|passwd|secret|token|api_?key){_SET}([A-Za-z0-9+/_.=-]+)"
PARTS = {
    "assign": Part(ASSIGNED, "secret", False),
    "access": Part(r"AKIA[A-Z0-9]{12,}", "identifier", False, "AKIA"),
    "hex": Part(r"[0-9a-f]{32,}", "secret", False),
    "identifier": Part(rf"(?<![A-Za-z0-9])(?i:user(?:_?name)?|login|account|client_?id|key_?id){_SET}[A-Za-z0-9._@-]{{3,}}", "identifier", True),
    "secret": Part(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", "secret", True),
    "endpoint": Part(r"(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{1,20}://[A-Za-z0-9.-]+(?::[0-9]+)?", "endpoint", True, "://"),
}
_BREAK = "break"
_BLANK_LINE = r"\n[\x20\t\r]*\n"


def _sure(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, ASSIGNED, 1)) >= 8
    if kind == "secret":
        return match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]")
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, hint: str | None) -> Column:
    """Each match in turn: how much text lies before it since the last one, and its length."""
    both = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda match, gap: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("length"), _sure(kind, match).alias("sure")))
    found = F.filter(both, lambda match: match["length"].isNotNull())
    seen = text.rlike(pattern) if hint is None else text.contains(hint)
    return F.coalesce(F.when(seen, found), F.array().cast("array<struct<kind:string,gap:bigint,length:bigint,sure:boolean>>"))


def _places(docs: DataFrame) -> DataFrame:
    """(row, check, doc_id, copies, kind, start, end), one row per match and one of no
    kind per document. Equal documents are one, with the number of its copies."""
    text = F.col("text")
    itself = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).cast("long").alias("gap"), F.lit(0).cast("long").alias("length"), F.lit(True).alias("sure")))
    parts = F.concat(itself, *(_matches(text, kind, part.pattern, part.hint) for kind, part in PARTS.items()))
    weak = F.exists("parts", lambda part: part["kind"].isin([kind for kind, part in PARTS.items() if part.weak]))
    breaks = F.when(weak, F.concat("parts", _matches(text, _BREAK, _BLANK_LINE, "\n"))).otherwise(F.col("parts"))
    each = (docs.withColumn("parts", parts)
            .select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64(F.lit(1), "doc_id", "text").alias("check"), "doc_id",
                    F.posexplode(breaks).alias("i", "part"))
            .select("row", "check", "doc_id", "i", "part.*").repartition("row", "check")
            .groupBy("row", "check", "doc_id", "kind", "i", "gap", "length", "sure").agg(F.count("*").alias("copies")))
    so_far = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "check", "kind").orderBy("i"))
    return (each.withColumn("end", so_far).withColumn("start", F.col("end") - F.col("length"))
            .where("kind is null or sure").select("row", "check", "doc_id", "copies", "kind", "start", "end"))


def _linked(parts: DataFrame, reach: int) -> DataFrame:
    """Weak parts that have a complementary one within reach in the same scope. The
    scope is cut into cells as long as the reach, so partners are in one of three."""
    cell = F.floor(F.col("start") / reach)
    place = ["row", "check", "scope", "cell"]
    others = (parts.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
              .select(*place, F.col("role").alias("other"), F.col("start").alias("from"), F.col("end").alias("to")))
    near = (F.col("start") - F.col("to") <= reach) & (F.col("from") - F.col("end") <= reach)
    fits = (F.col("role") == "secret") != (F.col("other") == "secret")
    weak = parts.where("weak").withColumn("cell", cell).alias("a")
    return weak.join(others.alias("b"), [*(F.col(f"a.{c}") == F.col(f"b.{c}") for c in place), near, fits], "left_semi").drop("cell")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Where each document holds secrets.

    Returns (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked), one row
    per input row. Counts and digest are of the finds that need no other; ``spans`` lists
    these and the linked parts as kind:start:end in code points, by start, then kind. A
    secret needs an identifier or an endpoint at most ``reach`` code points away, without
    a blank line between them, and the other way round. Weak parts inside a plain find
    aren't listed again. A null text has no secrets; repeated rows each give one row.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    one_of = lambda names: F.col("kind").isin(list(names))
    is_weak = one_of(kind for kind, part in PARTS.items() if part.weak)
    role = F.coalesce(*(F.when(one_of(k for k, p in PARTS.items() if p.role == name), name) for name in ("identifier", "secret", "endpoint")))
    in_text = Window.partitionBy("row", "check").orderBy("start", is_weak, F.desc("end"))
    parts = stored(
        _places(given).withColumn("weak", F.coalesce(is_weak, F.lit(False))).withColumn("role", role)
        .withColumn("scope", F.count_if(F.col("kind") == _BREAK).over(in_text))
        .withColumn("covered", F.max(F.when(~F.col("weak") & (F.col("kind") != _BREAK), F.col("end"))).over(in_text))
        .where((F.col("kind").isNull() | (F.col("kind") != _BREAK)) & ~(F.col("weak") & F.coalesce(F.col("covered") >= F.col("end"), F.lit(False)))).drop("covered"),
        "credential-parts")

    number = F.array_position(F.array(*map(F.lit, PARTS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", number.alias("number"), "end", "kind"))
    found = (parts.where("not weak").union(_linked(parts.where("kind is not null"), reach).select(*parts.columns))
             .groupBy("row", "check").agg(
                 F.first("doc_id").alias("doc_id"), F.max("copies").alias("copies"),
                 *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, part in PARTS.items() if not part.weak),
                 F.collect_list(F.when(~F.col("weak"), span)).alias("base"), F.collect_list(span).alias("all"), F.count_if("weak").alias("n_linked")))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"), "n_linked")
