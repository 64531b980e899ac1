"""Secret scans over every version of every file, with a ledger of what was scanned.

A version's text is addressed by its SHA-256.  The ledger keeps one row per text and
rule version with the spans found, so a scan reads only texts that a rule
version has not seen, and equal texts are scanned once however many paths hold
them.  Findings are joined back to all paths.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, left to right, whose ``group`` has ``least`` characters.

    ``version`` changes whenever the rule does, so that all texts are scanned again for it.
    A group other than 0 must end where the match ends.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access keys, long hexadecimal tokens.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", 1, "AKIA[A-Z0-9]+", least=20),
    # Greedy runs, so dropping runs under 24 characters is the same as asking for 24.
    Rule("hex", 1, "[0-9a-f]{24,}", least=24),
)

#: Matches whose positions are summed at a time.
BLOCK = 256

LEDGER_SCHEMA = "blob binary, kind string, version int, spans array<struct<start: int, end: int>>"


def blob_id(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; NULL counts as an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _ends(steps: Column) -> Column:
    """Running sums of an array of numbers.

    Blocks are summed one by one, then the block totals, so that growing lists stay short.
    """
    def grown(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda sums, v: F.concat(
            sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + v)))

    def shifted(blocks: Column) -> Column:
        def shift(totals: Column) -> Column:
            return F.flatten(F.transform(blocks, lambda block, k: F.transform(
                block, lambda end: end + F.coalesce(F.get(totals, k - 1), F.lit(0)))))
        return _bound(grown(F.transform(blocks, lambda block: F.element_at(block, -1))), shift)

    def blocked(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), (F.size(steps) - 1).cast("int"), F.lit(BLOCK)),
                           lambda start: grown(F.slice(steps, start + 1, BLOCK)))
    return _bound(steps, lambda s: F.when(F.size(s) > 0, _bound(blocked(s), shifted)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans_of(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in characters) of the rule's matches in ``text``.

    The text between matches comes from a split at the same pattern, so the lengths
    of gaps and matches add up to positions.
    """
    gaps = F.transform(F.split(text, rule.pattern), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    group = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)

    def spans(matches: Column) -> Column:
        ends = _ends(F.transform(matches, lambda m: m["gap"] + m["whole"]))
        found = _bound(ends, lambda e: F.transform(matches, lambda m, k: F.when(
            m["kept"] >= rule.least, F.struct((F.get(e, k) - m["whole"]).alias("start"), F.get(e, k).alias("end")))))
        return F.filter(found, lambda span: span.isNotNull())

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"),
                           group.alias("kept"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _bound(matches, spans)).otherwise(none)


def read_ledger(spark, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None before its first scan."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if system.exists(files) else None


def scan_new_blobs(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scans the distinct texts (column ``text``) that a rule version has not seen, and adds them to the ledger."""
    spark = texts.sparkSession
    blobs = texts.select(blob_id(texts["text"]).alias("blob"),
                         F.coalesce(texts["text"], F.lit("")).alias("text"))
    seen = read_ledger(spark, ledger)
    open_rules = F.array(*[F.lit(k) for k in range(len(rules))])
    if seen is not None:
        index = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), k)
                             for k, r in enumerate(rules)])
        done = (seen.select("blob", index.alias("rule")).filter("rule is not null")
                .groupBy("blob").agg(F.collect_set("rule").alias("done")))
        blobs = blobs.join(done, "blob", "left")
        open_rules = F.array_except(open_rules, F.coalesce("done", F.array().cast("array<int>")))
    blobs = (blobs.withColumn("open", open_rules).filter(F.size("open") > 0)
             .groupBy("blob").agg(F.any_value("text").alias("text"), F.any_value("open").alias("open")))
    scans = F.array(*[
        F.when(F.array_contains("open", k),
               F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                        spans_of(F.col("text"), r).alias("spans"))) for k, r in enumerate(rules)])
    (blobs.select("blob", F.explode(scans).alias("scan")).filter("scan is not null")
     .select("blob", "scan.*").write.mode("append").parquet(ledger))


def scan_secrets(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``versions`` (all, if not given) in a struct ``row``, beside ``findings``: kind, start and end of every secret.

    ``versions`` has a column ``text`` and one row per path and historical version.  ``ledger``
    is a shared folder that later scans use again.  Findings are sorted by start, then in the
    order of ``rules``; rows without secrets have an empty array.  A NULL text is an empty one.
    """
    scan_new_blobs(versions, ledger, rules)
    order = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), k)
                         for k, r in enumerate(rules)])
    spans = (read_ledger(versions.sparkSession, ledger).withColumn("rule", order)
             .filter((F.col("rule").isNotNull()) & (F.size("spans") > 0))
             .select("blob", "kind", "rule", F.explode("spans").alias("span")))
    found = spans.groupBy("blob").agg(F.array_sort(F.collect_set(
        F.struct("span.start", "rule", "span.end", "kind"))).alias("findings"))
    rows = versions.select(F.struct(*[versions[c] for c in keep or versions.columns]).alias("row"),
                           blob_id(versions["text"]).alias("blob"))
    none = F.array().cast(found.schema["findings"].dataType)
    return (rows.join(found, "blob", "left")
            .select("row", F.coalesce("findings", none).alias("findings")))
