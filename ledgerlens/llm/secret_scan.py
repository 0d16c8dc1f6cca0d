"""Secret scans with ownership frequency over the whole corpus.

Candidates are found by pattern. A value that many owners have copied into
their repositories is an example from some manual; one that only a single
owner has looks like a live credential. So every candidate's value is counted
by the distinct repositories and owners that hold it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.spans import measured, parts
from ledgerlens.llm.storage import staged

# The looked-ahead letters let most places of a text be dismissed at once.
ASSIGN = (r"""(?=[pstaPSTA])(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
# Kinds in the order in which spans at one place are listed. The last one holds
# credentials that their issuers mark by a prefix.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "issued": r"(?=[gsrxAyn])\b(?:gh[opsur]_|github_pat_|glpat-|sk_live_|rk_live_|sk-|xox[abprs]-|AIza|ya29\.|npm_)[A-Za-z0-9_-]{16,}",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:3]
ASSIGNED_CHARACTERS = 12
EXAMPLE_OWNERS = 3


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by start and then by kind."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repository_col: str = "doc_id", owner_col: str = "source", text_col: str = "text",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id`` (the repository) and an array of ``secrets``.

    Each secret has ``start``, ``kind_no`` (place in ``KINDS``), ``stop``
    (code points, exclusive), ``repositories`` and ``owners`` (how many
    distinct ones hold the value), and ``live``: held by fewer than
    ``example_owners`` owners. Values that an issuer's prefix marks are
    reported only while live; all others always.

    Null and empty texts have no secrets; a null owner counts as one owner.
    Repeated rows are returned as often as they come, and count once as
    repository. Other columns are ignored; an empty table gives an empty result.
    """
    # The only pass over the texts. What it keeps is small, and its row
    # numbers hold for all later steps because they are written.
    scanned = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(repository_col).alias("doc_id"), F.col(owner_col).alias("owner"),
            *(measured(parts(F.col(text_col), pattern)).alias(kind) for kind, pattern in PATTERNS.items())),
        "scanned")
    cut = F.filter(F.array(*(F.struct(F.lit(n).alias("kind_no"), F.col(kind).alias("parts")) for n, kind in enumerate(KINDS))),
                   lambda k: k["parts"].isNotNull())
    before = Window.partitionBy("row", "kind_no").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    value = F.when(F.col("kind_no") == 0, F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    found = (
        scanned.select("row", "doc_id", "owner", F.explode(cut).alias("cut"))
        .select("row", "doc_id", "owner", "cut.kind_no", F.posexplode("cut.parts").alias("place", "part"))
        .withColumn("start", F.sum("part.length").over(before))
        .where("part.match IS NOT NULL").withColumn("match", F.col("part.match")).withColumn("value", value)
        .where((F.col("kind_no") > 0) | (F.length("value") >= ASSIGNED_CHARACTERS))
        .select("row", "doc_id", "owner", "kind_no", "start", (F.col("start") + F.col("part.length")).alias("stop"),
                F.xxhash64("value").alias("value"))
    )
    found = staged(found, "candidates")
    held = found.groupBy("value", "owner", "doc_id").agg(F.lit(1).alias("one")) \
        .groupBy("value", "owner").agg(F.count("*").alias("repositories")) \
        .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    judged = found.join(held, "value").withColumn("live", F.col("owners") < example_owners) \
        .where((F.col("kind_no") < len(BASE_KINDS)) | F.col("live")) \
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind_no", "stop", "repositories", "owners", "live")).alias("secrets"))
    return scanned.select("row", "doc_id").join(judged, "row", "left") \
        .select("doc_id", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType)).alias("secrets"))


def secret_report(scanned: DataFrame) -> DataFrame:
    """Counts and lists of the spans found by ``scan_secrets``.

    ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256``, the digest of the
    list of spans of these three kinds; ``spans``, the list of all; ``n_live``
    and ``n_example``.
    """

    def number(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    return scanned.select(
        "doc_id",
        number(lambda s: s["kind_no"] == 0).alias("n_assign"),
        number(lambda s: s["kind_no"] == 1).alias("n_access"),
        number(lambda s: s["kind_no"] == 2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind_no"] < len(BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: ~s["live"]).alias("n_example"),
    )
