"""Secret scans: candidate credentials, judged by how many repositories and owners hold the same value."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorwatch.llm.rows import row_key


class Kind(NamedTuple):
    """A pattern for one kind of secret. ``group`` holds the secret itself, of ``least`` characters or more."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


# Kinds that are reported wherever they match.
BASE_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}"),
)

# Tokens of hosted services and logins within addresses.
SERVICE_KINDS = (
    Kind("hosted", r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})"),
    Kind("login", r"://[A-Za-z0-9_.-]+:[^\s:/@]{8,}@", 0, 1),
)

KINDS = BASE_KINDS + SERVICE_KINDS


def _pieces(text: Column, kind: Kind, order: int) -> Column:
    """The text as gaps and matches in turn: for each match, leftmost first, the length of the gap before it and the match."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pieces = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.lit(order).alias("order"), gap.alias("gap"), hit.alias("hit")))
    return F.when(text.rlike(kind.pattern), F.filter(pieces, lambda p: p["hit"].isNotNull())).otherwise(F.array().cast("array<struct<order:int,gap:int,hit:string>>"))


def find_candidates(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per candidate secret: ``key, owner, repository, start, order, end, kind, secret``.

    Offsets are code points. Matches become rows, and running sums over a document's rows place them, so the
    work grows in proportion to the matches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = docs.select(row_key().alias("key"), F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), text.alias("text"))
    rows = named.select("key", "owner", "repository", F.posexplode(F.concat(*[_pieces(F.col("text"), kind, i) for i, kind in enumerate(KINDS)])).alias("place", "piece"))
    rows = rows.select("key", "owner", "repository", "place", "piece.*").repartition("key").dropDuplicates(["key", "owner", "place"])
    end = F.sum(F.col("gap") + F.length("hit")).over(Window.partitionBy("key", "owner", "order").orderBy("place")).cast("int")
    chosen = lambda value: F.coalesce(*[F.when(F.col("order") == i, value(kind)) for i, kind in enumerate(KINDS)])
    found = rows.select("key", "owner", "repository", (end - F.length("hit")).alias("start"), "order", end.alias("end"), chosen(lambda k: F.lit(k.name)).alias("kind"),
                        chosen(lambda k: F.regexp_extract("hit", k.pattern, k.group) if k.group else F.col("hit")).alias("secret"))
    return found.where(F.length("secret") >= chosen(lambda k: F.lit(k.least)))


def judge(candidates: DataFrame, copied_owners: int = 3) -> DataFrame:
    """Add ``copied``: whether ``copied_owners`` or more owners hold the same secret, in as many repositories.

    Such a value is a sample that people copy; one that few owners hold looks live. A missing
    owner or repository counts as one of its own.
    """
    value = F.xxhash64("secret").alias("value")
    held = candidates.select(value, "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    copied = spread.where((F.col("owners") >= copied_owners) & (F.col("repositories") >= copied_owners)).select("value", F.lit(True).alias("copied"))
    return candidates.withColumn("value", F.xxhash64("secret")).join(copied, "value", "left") \
        .withColumn("copied", F.coalesce("copied", F.lit(False)))


def scan_secrets(docs: DataFrame, copied_owners: int = 3) -> DataFrame:
    """Secrets of every document: ``doc_id, found, n_live, n_copied``.

    ``docs`` has ``doc_id, text, source``; the source is the owner and the document the repository.
    ``found`` is an array of spans (start, order, end, kind, secret, copied) by start, then kind; it is
    empty for null and empty texts. Widely copied values are in it too, and counted apart.
    Copies of a row get equal results.
    """
    judged = judge(find_candidates(docs).checkpoint(), copied_owners)
    span = F.struct("start", "order", "end", "kind", "secret", "copied")
    by_row = judged.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,order:int,end:int,kind:string,secret:string,copied:boolean>>"))
    copied = F.size(F.filter("found", lambda s: s["copied"]))
    return docs.select("doc_id", row_key().alias("key")).join(by_row, "key", "left").withColumn("found", found) \
        .select("doc_id", "found", (F.size("found") - copied).cast("long").alias("n_live"), copied.cast("long").alias("n_copied"))


def spans_of(spans: str, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, cuts: Column, end: Column, mask: str) -> Column:
    """``text`` with each cut (from, to) kept up to ``to`` and then masked, and all after ``end`` kept.

    Characters of equal width are cut in bytes, which takes no search for each place.
    """
    piece = lambda wide, start, size: F.decode(F.substring(wide, start * 4 + 1, size * 4), "UTF-32")
    return F.transform(F.array(F.encode(text, "UTF-32")), lambda wide: F.concat(
        F.array_join(F.transform(cuts, lambda c: F.concat(piece(wide, c["from"], c["to"] - c["from"]), F.lit(mask))), ""),
        piece(wide, end, F.length(text))))[0]


def mask_live_secrets(docs: DataFrame, mask: str = "<secret>", copied_owners: int = 3) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``mask`` where it was found; ``n_chars`` (if there) follows.

    Widely copied samples stay, and so does the same word elsewhere. Only documents that hold a match are shuffled.
    """
    live = judge(find_candidates(docs).checkpoint(), copied_owners).where(~F.col("copied")).select("key", (F.col("end") - F.length("secret")).alias("start"), "end").distinct()
    before = F.coalesce(F.max("end").over(Window.partitionBy("key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = F.when(F.col("start") >= F.col("before"), F.struct(F.col("before").alias("from"), F.col("start").alias("to")))  # a secret within another one is gone with it
    cuts = live.withColumn("before", before).groupBy(F.col("key").alias("_key")).agg(F.array_sort(F.collect_list(cut)).alias("_cuts"), F.max("end").alias("_end"))
    suspect = reduce(lambda a, b: a | b, [F.coalesce(F.col("text"), F.lit("")).rlike(k.pattern) for k in KINDS])
    held = docs.where(suspect).join(cuts, row_key() == F.col("_key"), "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(_masked(F.col("text"), F.col("_cuts"), F.col("_end"), mask))
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return docs.where(~suspect).unionByName(held.withColumn("text", text).select(*columns))
