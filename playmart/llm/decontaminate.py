"""Find benchmark questions in texts, also with other numbers, names and units.

Windows of five words are joined by hash, in three readings: with numbers, names
and units as open slots, with numbers and units only, and word for word. All
readings ignore case and white space, so a copy counts however it is set; the
last two also find it where names cannot be told by their capitals.

Where two texts come from one template, each number, name or unit of the
question stands for one and the same value throughout a place in the text, and no
value stands for two. Of values that contradict each other, the one in most slots
holds, and none if they are equally frequent. A window with a value that does not
hold is left out, unless its words are the question's own.

A text also leaks a question if it has half of the question's words, in windows
that agree word for word. A question of fewer than five words is one window of its
own length, and one of hardly anything but slots is only found word for word.

Words are runs of letters, combining marks and digits, and a name is a capitalised
word inside a sentence. Null texts and texts without words match nothing; repeated
questions and rows with equal ids count once. Without documents or questions,
nothing is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from playmart.llm.frames import broadcast_if_small, compose
from playmart.session import cut_lineage

WINDOW_WORDS = 5
#: A window with fewer words outside its open slots is left out of a reading: it would fit any list of names or numbers.
MIN_FIXED_WORDS = 3

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm km kg mg ml metre metres meter meters kilometre kilometres kilometer kilometers mile miles foot feet "
    "inch inches gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent"
).split()

NAME, NUMBER, UNIT = 1, 2, 3
#: The open slots of each reading. Every window that one reading has, the next ones have too.
READINGS = ((NAME, NUMBER, UNIT), (NUMBER, UNIT), ())

#: Stands before a name, so that it survives lower-casing.
_NAME_MARK = "\u0001"


def raw_words(text: Column) -> Column:
    """Lower-case words of a text, each name with a mark in front."""
    bare = F.translate(compose(text), _NAME_MARK, " ")
    marked = F.regexp_replace(bare, r"(?<=[\p{L}\p{M}\p{Nd},;])[\s\u00a0]+(?=\p{Lu}\p{Ll})", f" {_NAME_MARK}")
    return F.array_remove(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{Nd}}{_NAME_MARK}]+"), "")


def plain(word: Column) -> Column:
    """A raw word without the mark of a name."""
    return F.when(word >= "a", word).otherwise(F.ltrim(word, F.lit(_NAME_MARK)))


def slot_type(word: Column) -> Column:
    """The type of slot that a raw word fills, 0 for an ordinary word."""
    bare = plain(word)
    return (
        F.when(bare.isin(NUMBER_WORDS) | F.substring(bare, 1, 1).between("0", "9"), NUMBER)
        .when(bare.isin(UNITS), UNIT)
        .when(word.startswith(_NAME_MARK), NAME)
        .otherwise(0)
    )


def _windows(texts: DataFrame, name: str) -> DataFrame:
    """One row per window: the other columns, the window's place, words, slot types and a hash for each reading."""
    at = F.col(f"{name}_at")
    others = [c for c in texts.columns if c != "words"]

    def window_hash(open_slots: tuple[int, ...]) -> Column:
        def part(k: int) -> Column:
            slot, word = F.get("types", at + k), F.get("hashes", at + k)
            return F.when(slot.isin(*open_slots), slot.cast("long")).otherwise(word) if open_slots else word

        return F.xxhash64(*map(part, range(WINDOW_WORDS)))

    # The plain form would first filter by the size of the array, and for that split every text once more.
    return (
        texts.select(*others, F.transform("words", plain).alias("words"), F.transform("words", slot_type).alias("types"))
        .select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .select("*", F.posexplode_outer("hashes").alias(f"{name}_at", "first"))
        .where(at + WINDOW_WORDS <= F.size("hashes"))
        .select(
            *others,
            at,
            F.array(*map(window_hash, READINGS)).alias("windows"),
            F.slice("words", at + 1, WINDOW_WORDS).alias(f"{name}_words"),
            F.slice("types", at + 1, WINDOW_WORDS).alias(f"{name}_types"),
        )
    )


def _values(slots: str) -> Column:
    """Each pair of a question's value and the text's value for it, with the number of slots that have it."""
    pairs = F.array_distinct(F.transform(slots, lambda p: F.struct(p["asked"].alias("asked"), p["found"].alias("found"))))

    def count(v: Column) -> Column:
        return F.size(F.filter(slots, lambda p: (p["asked"] == v["asked"]) & (p["found"] == v["found"])))

    return F.transform(pairs, lambda v: F.struct(v.alias("pair"), count(v).alias("n")))


def _outvoted(values: str) -> Column:
    """The pairs that contradict another one which at least as many slots have."""

    def contradicts(a: Column, b: Column) -> Column:
        return (a["asked"] == b["asked"]) != (a["found"] == b["found"])

    lost = F.filter(
        values, lambda r: F.exists(values, lambda o: contradicts(r["pair"], o["pair"]) & (o["n"] >= r["n"]))
    )
    return F.transform(lost, lambda r: r["pair"])


def _find_short(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Questions of fewer than WINDOW_WORDS words, which a text holds as a whole or not at all."""

    def whole(length: int) -> Column:
        def window(at: Column) -> Column:
            return F.xxhash64(*[F.get("hashes", at + k) for k in range(length)])

        places = F.sequence(F.lit(0), F.greatest(F.size("hashes") - length, F.lit(0)))
        return F.when(F.size("hashes") >= length, F.array_distinct(F.transform(places, window)))

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(name, F.transform("words", lambda w: F.xxhash64(plain(w))).alias("hashes"))

    short = hashed(items.where(F.size("words").between(1, WINDOW_WORDS - 1)), "item_id")
    short = cut_lineage(short.distinct())
    found = None
    for length in sorted(row[0] for row in short.select(F.size("hashes")).distinct().collect()):
        asked = short.where(F.size("hashes") == length).select("item_id", F.explode(whole(length)).alias("window"))
        held = hashed(texts, "doc_id").select("doc_id", F.explode(whole(length)).alias("window"))
        met = held.join(broadcast_if_small(asked), "window").select("doc_id", "item_id").distinct()
        found = met if found is None else found.unionByName(met)
    none = StructType([texts.schema["doc_id"], items.schema["item_id"]])
    return texts.sparkSession.createDataFrame([], none) if found is None else found


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_containment: float = 0.8,
    min_covered: float = 0.5,
) -> DataFrame:
    """One row per document and question found in it: (doc_id, item_id, covered, containment, reworded).

    ``covered`` is the share of the question's words that lie in windows which the
    document has word for word. A question is found if that is at least
    ``min_covered``, or if ``containment`` is at least ``min_containment``.
    ``containment`` is the share of the question's windows that the document
    has with slots that agree, in the reading where it is largest. ``reworded`` tells that some number, name or unit differs from
    the question's.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), raw_words(F.col(item_text)).alias("words"))
    # How many readings have the window: the last ones.
    fixed = [F.size(F.filter("item_types", lambda t: ~t.isin(*slots))) if slots else F.lit(WINDOW_WORDS) for slots in READINGS]
    n_readings = sum((n >= MIN_FIXED_WORDS).cast("int") for n in fixed)
    asked = cut_lineage(
        _windows(items.distinct(), "item")
        .withColumn("n_readings", n_readings)
        .withColumn("window", F.explode(F.array_distinct(F.slice("windows", -F.col("n_readings"), F.col("n_readings")))))
        .drop("windows")
    )
    texts = documents.select(F.col(doc_id).alias("doc_id"), raw_words(F.col(text)).alias("words"))
    windows = _windows(texts, "doc").select("doc_id", "doc_at", "doc_words", F.explode(F.array_distinct("windows")).alias("window"))
    met = windows.join(broadcast_if_small(asked), "window")

    # Windows at one distance from the question's own belong to one place in the text.
    place = ["doc_id", "item_id", "shift"]
    slots = F.filter(
        F.transform(
            F.arrays_zip(F.col("item_words").alias("asked"), F.col("doc_words").alias("found"), F.col("item_types").alias("type")),
            lambda p, k: F.when(
                p["type"] > 0,
                F.struct((F.col("item_at") + k).alias("at"), p["asked"].alias("asked"), p["found"].alias("found")),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    same = F.col("item_words") == F.col("doc_words")
    places = (
        met.select(
            *place[:2], (F.col("doc_at") - F.col("item_at")).alias("shift"),
            F.struct("item_at", "n_readings", same.alias("same"), slots.alias("slots")).alias("met"),
        )
        .groupBy(*place)
        .agg(F.collect_set("met").alias("windows"))
        .select("*", F.array_distinct(F.flatten("windows.slots")).alias("slots"))
        .select("*", _values("slots").alias("values"))
        .select("*", _outvoted("values").alias("outvoted"))
    )
    agreeing = F.filter(
        "windows",
        lambda w: w["same"]
        | ~F.exists(w["slots"], lambda p: F.array_contains("outvoted", F.struct(p["asked"], p["found"]))),
    )
    found = (
        places.select(
            "doc_id", "item_id", F.explode(agreeing).alias("met"),
            F.exists("slots", lambda p: p["asked"] != p["found"]).alias("reworded"),
        )
        .groupBy("doc_id", "item_id", "met.item_at")
        .agg(
            F.max("met.n_readings").alias("n_readings"), F.max("reworded").alias("reworded"), F.max("met.same").alias("same")
        )
    )
    levels = range(1, len(READINGS) + 1)

    def count(name: str) -> list[Column]:
        return [F.count_if(F.col("n_readings") >= n).alias(f"{name}_{n}") for n in levels]

    totals = asked.groupBy("item_id", "item_at").agg(F.max("n_readings").alias("n_readings")).groupBy("item_id").agg(*count("all"))
    shares = [F.try_divide(F.col(f"found_{n}"), F.col(f"all_{n}")) for n in levels]
    words = F.array_distinct(F.flatten(F.transform("same_at", lambda at: F.sequence(at, at + WINDOW_WORDS - 1))))
    # Word for word, every window of a question counts.
    covered = F.size(words) / (F.col("all_1") + WINDOW_WORDS - 1)
    long = (
        found.groupBy("doc_id", "item_id")
        .agg(*count("found"), F.max("reworded").alias("reworded"), F.collect_set(F.when(F.col("same"), F.col("item_at"))).alias("same_at"))
        .join(totals, "item_id")
        .select("doc_id", "item_id", covered.alias("covered"), F.greatest(*shares).alias("containment"), "reworded")
        .where((F.col("covered") >= min_covered) | (F.col("containment") >= min_containment))
    )
    whole = F.lit(1.0)
    short = _find_short(texts, items).select(
        "doc_id", "item_id", whole.alias("covered"), whole.alias("containment"), F.lit(False).alias("reworded")
    )
    return long.unionByName(short)


def covered_questions(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", min_covered: float = 0.5,
) -> DataFrame:
    """One row per document and question of which it has ``min_covered`` of the words or more: (doc_id, item_id, covered).

    This is ``covered`` of ``find_benchmark`` alone, for which no slots are read.
    """

    def words(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
        found = F.split(F.lower(compose(F.col(value))), r"[^\p{L}\p{M}\p{Nd}]+")
        return rows.select(F.col(key).alias(name), F.array_remove(found, "").alias("words"))

    def windows(rows: DataFrame, *others: str) -> DataFrame:
        hashed = rows.select(*others, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        placed = hashed.select("*", F.posexplode_outer("hashes").alias("at", "first")).where(F.col("at") + WINDOW_WORDS <= F.size("hashes"))
        return placed.select(*others, "at", F.xxhash64(*[F.get("hashes", F.col("at") + k) for k in range(WINDOW_WORDS)]).alias("window"))

    texts, items = words(documents, doc_id, text, "doc_id"), words(benchmark, item_id, item_text, "item_id").distinct()
    # Equal ids may stand for several wordings, of which the longest counts.
    asked = cut_lineage(windows(items.withColumn("length", F.size("words")), "item_id", "length"))
    met = windows(texts, "doc_id").drop("at").join(broadcast_if_small(asked), "window")
    held = met.groupBy("doc_id", "item_id").agg(F.collect_set("at").alias("held"))
    lengths = asked.groupBy("item_id").agg(F.max("length").alias("length"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("held", lambda at: F.sequence(at, at + WINDOW_WORDS - 1)))))
    long = held.join(lengths, "item_id").select("doc_id", "item_id", (covered / F.col("length")).alias("covered"))
    short = _find_short(texts, items).select("doc_id", "item_id", F.lit(1.0).alias("covered"))
    return long.where(F.col("covered") >= min_covered).unionByName(short)


def without_found(documents: DataFrame, found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that ``found`` does not name, those without id included."""
    named = found.select(F.col("doc_id").alias("found")).distinct()
    return documents.join(named, documents[doc_id] == named["found"], "left_anti")
