"""Benchmark decontamination by templates with typed slots.

Numbers, names and units of a text are replaced by typed placeholders, so that
a benchmark question keeps its template when only its parameters change. A
document is suspected of holding an item when it has most of the item's
template windows. Then the slots are compared: wherever the item repeats a
value, the document has to repeat one too, or the likeness is only in form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

WINDOW_WORDS = 5
SIMILARITY = 0.8

# Characters for private use stand for the slots, so no text has them by chance.
NAME, NUMBER, UNIT = "\ue001", "\ue002", "\ue003"
# Capitalised words that are no names: articles, pronouns, question words, conjunctions, prepositions and auxiliary verbs.
FUNCTION_WORDS = (
    "a an the this that these those i you he she it we they my your his her its our their what which who whose when where why how "
    "if then than and or but so as at by for from in into of on to with after before while because there not no all each every some "
    "is are was were do does did has have had can could should would "
    "der die das den dem ein eine er sie es wir ihr ich und oder aber wenn wie was wer wo warum wann von mit für auf aus bei nach zu im ist sind hat "
    "le la les un une des du de et ou mais si il elle nous vous ils je que qui comment combien quand où pourquoi dans pour par sur avec est sont "
    "el los las una y o pero ella yo qué quién cómo cuántos cuándo dónde para con en son del al"
).split()
NAME_PATTERN = (rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{'|'.join(dict.fromkeys(w.capitalize() for w in FUNCTION_WORDS))})(?!\p{{L}}))"
                r"(?:\p{L}++(?<!\p{Lu}\p{Lu})|\p{Lu}(?!\p{L}))")
NUMBER_PATTERN = r"\p{N}+(?:[.,:/]\p{N}+)*"
# Units that can follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()
UNIT_PATTERN = rf"(?<={NUMBER}\s)(?:{'|'.join(UNITS)})\b"
# Bits of the filter that keeps a large benchmark's windows: 32 MB, whatever the benchmark's size.
FILTER_BITS, PAGE_BITS = 28, 15
BLANKS = " \t\n\x0b\f\r"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-case words without punctuation; a text without words gives an empty array."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[\p{P}\p{S}]+", ""), F.lit(BLANKS))
    return F.filter(F.split(plain, r"\s+"), lambda w: w != "")


def template(text: Column) -> Column:
    """``words`` with placeholders for names, numbers and units, at the same positions."""
    for pattern, slot in ((NAME_PATTERN, NAME), (NUMBER_PATTERN, NUMBER), (f"(?i){UNIT_PATTERN}", UNIT)):
        text = F.regexp_replace(text, pattern, slot)
    return words(text)


def windows(text: Column, size: int = WINDOW_WORDS) -> Column:
    """Hashes of all runs of ``size`` template words; of the whole template if it is shorter.

    A run of nothing but placeholders would be like any other, so its own words are hashed instead.
    """
    slots = F.create_map(*(F.lit(x) for k, slot in enumerate((NAME, NUMBER, UNIT)) for x in (slot, k)))
    hashed = F.transform(template(text), lambda w: F.when(w.isin(NAME, NUMBER, UNIT), slots[w].cast("long")).otherwise(F.xxhash64(w)))

    def run(of: Column, start: Column) -> list[Column]:
        return [F.get(of, start + j) for j in range(size)]

    def worded(start: Column, h: Column) -> Column:
        """Null for a run of placeholders only: all its numbers are from 0 to 2."""
        return F.when((F.greatest(*run(h, start), F.lit(0)) > 2) | (F.least(*run(h, start), F.lit(0)) < 0), F.xxhash64(*run(h, start)))

    def completed(runs: Column) -> Column:
        own_words = F.transform(words(text), lambda w: F.xxhash64(w))
        return F.when(F.exists(runs, lambda r: r.isNull()), _bound(own_words, lambda own: F.transform(
            runs, lambda r, k: F.coalesce(r, F.xxhash64(*run(own, k)))))).otherwise(runs)

    return _bound(hashed, lambda h: _bound(F.slice(
        F.transform(h, lambda _, k: worded(k, h)), F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(1))), completed))


def _known_windows(found: DataFrame, known: DataFrame, broadcast_rows: int) -> DataFrame:
    """``found`` joined to the benchmark's windows.

    A benchmark of more than ``broadcast_rows`` windows isn't broadcast. Its
    windows set bits in a filter of fixed size instead, which keeps most other
    windows of the corpus out of the shuffle.
    """
    if known.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return found.join(F.broadcast(known), "window")
    bit = F.pmod("window", F.lit(1 << FILTER_BITS))
    page, place = F.shiftright(bit, PAGE_BITS), bit.bitwiseAND((1 << PAGE_BITS) - 1)
    pages = known.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = found.withColumn("page", page).join(F.broadcast(pages), "page") \
        .where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).drop("page", "bits")
    return likely.join(known, "window")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                 similarity: float = SIMILARITY, broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``doc_id``, ``item_id``, ``matched`` and ``item_windows`` (different windows
    found and in all), ``slot_values`` and ``consistent_values`` (different
    values in the item's slots, and those that the document replaces in one way
    only). A pair needs ``similarity`` of the windows and of the values. Where a
    document may hold an item several times, the most consistent place counts.

    Null and empty texts hold nothing and are found nowhere. An item shorter
    than a window matches only a document that is as short. Rows that repeat an
    id count as one document. Other columns are ignored; an empty table on
    either side gives an empty result.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).alias("item_text"))
    known = items.select("item_id", F.posexplode(windows(F.col("item_text"), window_words)).alias("at", "window")) \
        .groupBy("item_id", "window").agg(F.min("at").alias("at"))
    known = staged(known, "benchmark_windows")
    totals = known.groupBy("item_id").agg(F.count("*").alias("item_windows"))
    slot = F.col("shape").rlike(f"[{NAME}{NUMBER}{UNIT}]")
    slots = staged(
        items.select("item_id", F.posexplode(F.arrays_zip(template(F.col("item_text")).alias("shape"), words(F.col("item_text")).alias("value"))).alias("at", "word"))
        .select("item_id", "at", "word.shape", "word.value").where(slot), "benchmark_slots")

    placed = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(windows(F.col(text_col), window_words)).alias("place", "window"))
    found = (
        _known_windows(placed, known, broadcast_rows)
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("ats"))
        .groupBy("doc_id", "item_id").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).cast("long").alias("matched"),
            F.collect_list(F.struct(F.size("ats").alias("n"), "shift")).alias("shifts"))
        .join(broadcast_if_small(totals), "item_id").where(F.col("matched") >= similarity * F.col("item_windows"))
        # Each place where the item may stand; one with a word put in or left out still has half of the windows at one shift.
        .withColumn("shifts", F.filter("shifts", lambda s: (s["n"] >= similarity / 2 * F.col("item_windows")) | (s["n"] == F.array_max("shifts")["n"])))
    )
    found = staged(found, "suspects")

    wanted = staged(
        found.select("doc_id", "item_id", F.explode("shifts.shift").alias("shift")).join(broadcast_if_small(slots), "item_id").groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "shift", "value", (F.col("at") + F.col("shift")).cast("int").alias("place"))).alias("wanted")),
        "wanted_slots")
    replaced = _bound(words(F.col("text")), lambda t: F.transform(
        "wanted", lambda w: F.struct(w["item_id"].alias("item_id"), w["shift"].alias("shift"), w["value"].alias("value"), F.get(t, w["place"]).alias("found"))))
    values = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(wanted, "doc_id")
        .select("doc_id", F.explode(replaced).alias("slot")).select("doc_id", "slot.*")
        .groupBy("doc_id", "item_id", "shift", "value").agg(F.count_distinct("found").alias("ways"))
        .groupBy("doc_id", "item_id", "shift").agg(F.count("*").alias("slot_values"), F.count_if(F.col("ways") <= 1).alias("consistent_values"))
        .groupBy("doc_id", "item_id").agg(F.max("slot_values").alias("slot_values"), F.max("consistent_values").alias("consistent_values"))
    )
    none = F.lit(0).cast("long")
    return found.join(values, ["doc_id", "item_id"], "left").select(
        "doc_id", "item_id", "matched", "item_windows", F.coalesce("slot_values", none).alias("slot_values"),
        F.coalesce("consistent_values", none).alias("consistent_values"),
    ).where(F.col("consistent_values") >= similarity * F.col("slot_values"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    held = contaminated(docs, benchmark, id_col, **settings).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(held, id_col, "left_anti")
