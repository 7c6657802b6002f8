"""Line de-duplication by templates, the way log parsers group messages.

Lines are routed through a tree of fixed depth: by their number of tokens, then
by their first tokens, where tokens with digits count as variable.  Within a
leaf, a token stays part of the template if enough documents have it at that
place; any other is a variable field.  Lines whose template recurs across many
documents are boilerplate (licences, signatures, navigation, log records) and
are dropped, whatever their variable fields hold.  Long lines are passages that
were copied: they are dropped if only two different texts have them.

Scale: leaves are first counted by hash.  Only lines of recurring leaves are taken
apart into tokens, once for all documents with the same lines in a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.session import materialize

VARIABLE = "<*>"
#: White space other than a single plain space.
WIDE = r"[^\S ]\s*+| \s++"
WITH_DIGITS = r"(?<![^ ])[^ \d]*+\d[^ ]*"
DEPTH = 3
LEAST_DOCUMENTS = 20
#: Lines of more tokens than this don't recur by chance, so few different texts are enough.
SHORT_LINE = 50
LEAST_TEXTS = 2
LEAST_CONSTANT = 0.5


def _document() -> Column:
    """What identifies a document: rows that repeat both doc_id and text are the same one."""
    return F.xxhash64("doc_id", "text")


def _masked(line: Column) -> Column:
    """A line's tokens, whatever white space separates them, with single spaces; those with digits are variables."""
    tokens = F.trim(F.regexp_replace(line, WIDE, " "))
    return F.when(line.rlike("[0-9]"), F.regexp_replace(tokens, WITH_DIGITS, VARIABLE)).otherwise(tokens)


def _leaf(masked: Column) -> Column:
    """Where the tree puts a masked line: its number of tokens and its first ones."""
    return F.xxhash64(_spaces(masked), F.substring_index(masked, " ", DEPTH))


def _spaces(masked: Column) -> Column:
    return F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit("")))


def _added_up(rows: DataFrame, of: list[str], **sums: str) -> DataFrame:
    """``rows`` with columns added up over all with the same ``of``, those of one ``group`` counted once."""
    same = Window.partitionBy(*of)
    again = F.col("group").eqNullSafe(F.lag("group").over(same.orderBy("group")))
    return rows.withColumn("again", again).withColumns({
        name: F.sum(F.when(F.col("again"), 0).otherwise(F.col(count))).over(same) for name, count in sums.items()}).drop("again")


def _lines(docs: DataFrame) -> DataFrame:
    """The different lines of every document, as they are (``raw``) and ``masked``, with their leaf; no blank ones."""
    return docs.select(_document().alias("doc"), F.xxhash64("text").alias("text"),
                       F.explode(F.array_distinct(F.split("text", "\n"))).alias("raw")).where(
        F.col("raw").rlike(r"\S")).select("doc", "text", "raw", _masked(F.col("raw")).alias("masked")).withColumn(
        "leaf", _leaf(F.col("masked")))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Every document's lines as hashes, stored once for all steps that need no text."""
    return materialize(_lines(docs).select(
        "doc", F.xxhash64("raw").alias("raw"), F.xxhash64("masked").alias("line"), "leaf",
        (_spaces(F.col("masked")) >= SHORT_LINE).alias("long")), "hashed-lines")


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_constant: float = LEAST_CONSTANT,
                    hashed: DataFrame | None = None) -> DataFrame:
    """Hashes (``line``) of the masked lines whose template is in at least ``least_documents`` documents.

    For lines of over ``SHORT_LINE`` tokens, ``LEAST_TEXTS`` different texts are
    enough.  At least the share ``least_constant`` of a template's tokens must be
    constant.  A document counts once, however many of its lines have the template.
    """
    lines = _lines(docs).drop("raw")
    hashed = hashed_lines(docs) if hashed is None else hashed
    least = lambda long: F.when(long, min(LEAST_TEXTS, least_documents)).otherwise(least_documents)
    leaves = materialize(hashed.groupBy("leaf", "long").agg(
        F.count("*").alias("n")).where(F.col("n") >= least(F.col("long"))).select("leaf"), "recurring-leaves")
    # Documents with the same lines in a leaf form a group.
    groups = lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "text", "doc").agg(
        F.sort_array(F.collect_set("masked")).alias("lines")).groupBy("leaf", "text", "lines").agg(
        F.count("*").alias("documents")).groupBy("leaf", "lines").agg(
        F.sum("documents").alias("documents"), F.count("*").alias("texts"))
    of_line = ["leaf", "group", "line", "documents", "texts", "long"]
    tokens = groups.select("leaf", F.xxhash64("lines").alias("group"), "documents", "texts", F.explode("lines").alias("masked")).select(
        "*", F.xxhash64("masked").alias("line"), (_spaces(F.col("masked")) >= SHORT_LINE).alias("long")).select(
        *of_line, F.posexplode(F.split("masked", " ")).alias("at", "token"))
    constant = (F.col("having") >= least(F.col("long"))) & (F.col("token") != VARIABLE)
    templates = _added_up(tokens, ["leaf", "at", "token"], having="documents").select(
        *of_line, F.when(constant, F.struct("at", "token", "having")).alias("constant")).groupBy(*of_line).agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list("constant")).alias("constants"))
    # Few texts may share the value of a variable field, so a long line has a template for every limit on its tokens.
    limits = F.when(F.col("long"), F.array_distinct("constants.having")).otherwise(F.array(F.lit(least_documents).cast("long")))
    kept = templates.withColumn("limit", F.explode(limits)).withColumn(
        "constants", F.filter("constants", lambda c: c["having"] >= F.col("limit"))).where(
        F.size("constants") >= least_constant * F.col("size")).select(*of_line, F.xxhash64("constants").alias("template"))
    recurs = (F.col("in_documents") >= least_documents) | F.col("long") & (F.col("in_texts") >= LEAST_TEXTS)
    return _added_up(kept, ["leaf", "template"], in_documents="documents", in_texts="texts").where(
        recurs).select("line").distinct()


def without_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                            least_constant: float = LEAST_CONSTANT) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and the number of lines taken out in ``n_dropped``.

    Kept lines stay as they are and in order.  A null text stays null, with 0
    dropped; empty lines are never dropped.  Rows that repeat both doc_id and text
    count as one document.  An input column named n_dropped is replaced.
    """
    # Lines to drop are looked up by their hashes alone.
    hashed = hashed_lines(docs)
    recurring = materialize(recurring_lines(docs, least_documents, least_constant, hashed), "recurring-lines")
    found = hashed.select("doc", "raw", "line").join(recurring, "line", "left_semi")
    dropped = materialize(found.groupBy("doc").agg(F.collect_set("raw").alias("dropped")), "dropped-lines")

    key, names = _document(), [c for c in docs.columns if c != "n_dropped"]
    # One row per affected document has no size bound, so it is never broadcast.
    rows = docs.select(F.struct(*names).alias("row"), key.alias("doc")).join(dropped.hint("merge"), "doc", "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    some = F.col("dropped").isNotNull()
    text = F.when(some, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in names),
                       F.when(some, F.size(lines) - F.size(kept)).otherwise(0).alias("n_dropped"))
