"""SimHash fingerprints of whole texts, and search within a Hamming radius.

Every word votes with its weight on each of 128 signed bits, by two 64-bit
hashes. Votes are sums, so Spark adds them up per text with partial aggregates
and no text is ever held as a list of votes. Two counters of 32 bits share a
long, which halves the number of sums. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.components import connected_components
from sensorframe.llm.storage import stored
from sensorframe.operators.joins import broadcast_if_small
from sensorframe.sources.tables import read_table

BITS = 128
PARTS = 3
RADIUS = 16  # 48 pairs of different texts that share 80 % of their five-word sequences lay 0 to 16 bits apart
TWO_COUNTERS = 0x0000000100000001
NO_ID = -(2**63)


def _word_weight(word: Column) -> Column:
    """Long words say more about a text than short ones, which every text has."""
    n = F.octet_length(word)
    return F.when(n < 4, 1).otherwise(F.least(n, F.lit(15))).cast("long")


def fingerprint_texts(texts: DataFrame, keys: list[str], carried: list[str] | None = None,
                      text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys``: keys, carried, high and low half of the SimHash of the text.

    Equal texts have equal fingerprints, whatever their other columns. A bit is
    set when the words that set it in their hash weigh more than the others.
    Missing and empty texts have fingerprint 0. Texts that share all ``keys``
    count as one. ``carried`` names numeric columns that follow the keys.
    """
    carried = carried or []
    words = F.explode(F.split(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("\n"), F.lit(" ")), " "))
    votes = texts.select(*keys, *carried, words.alias("word")).select(
        *keys, *carried, F.when(F.col("word") == "", 0).otherwise(_word_weight(F.col("word"))).cast("long").alias("w"),
        F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1"))
    sums = [F.sum(F.col("w") * F.shiftright(h, j).bitwiseAND(F.lit(TWO_COUNTERS))).alias(f"{h}_{j}")
            for h in ("h0", "h1") for j in range(32)]
    added = votes.groupBy(*keys).agg(F.sum("w").alias("w"), *[F.max(c).alias(c) for c in carried], *sums)

    def half(h: str) -> Column:
        out = F.lit(0).cast("long")
        for j in range(32):
            total = F.col(f"{h}_{j}")
            for lane, count in ((0, total.bitwiseAND(F.lit(0xFFFFFFFF))), (32, F.shiftrightunsigned(total, 32))):
                out = out + F.when(count * 2 > F.col("w"), F.shiftleft(F.lit(1).cast("long"), j + lane)).otherwise(0)
        return out

    return added.select(*keys, *carried, half("h0").alias("high"), half("h1").alias("low"))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _masks(radius: int) -> Column:
    """(number, high, low) of masks, one of which hides all differences between any two fingerprints within ``radius`` bits.

    The bits are dealt to PARTS parts. One of them holds at most r = ``radius`` / PARTS of the
    differences. Each of its bits has a binary vector of length r + 1, and every
    other such vector v gives a mask of the bits whose vectors have an odd product
    with v. As r vectors never span all r + 1 dimensions, some v is orthogonal to
    those of all differing bits.
    """
    size = 2 ** (radius // PARTS + 1) - 1
    masks = []
    for part in range(PARTS):
        for v in range(1, size + 1):
            # Steps of 4 visit all vectors, as their number is odd, and let every mask keep about half of its part.
            kept = sum(1 << bit for i, bit in enumerate(range(part, BITS, PARTS)) if ((1 + 4 * i % size) & v).bit_count() % 2)
            high, low = (int.from_bytes(half, signed=True) for half in (kept.to_bytes(16)[:8], kept.to_bytes(16)[8:]))
            masks.append(F.struct(F.lit(len(masks)).cast("long").alias("number"), F.lit(high).cast("long").alias("high"),
                                  F.lit(low).cast("long").alias("low")))
    return F.array(*masks)


def _links(pairs: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """The pairs (a, b) whose fingerprints lie within ``radius`` bits of each other."""
    ends = {end: prints.select(F.col("node").alias(end), F.col("high").alias(f"{end}_high"), F.col("low").alias(f"{end}_low"))
            for end in "ab"}
    apart = distance((F.col("a_high"), F.col("a_low")), (F.col("b_high"), F.col("b_low")))
    return stored(pairs.join(ends["a"], "a").join(ends["b"], "b").where(apart <= radius).select("a", "b"), "links")


def near_classes(prints: DataFrame, radius: int = RADIUS, reach: int = 1) -> DataFrame:
    """(node, component) of every fingerprint that is linked to another one; a class is named after its smallest node.

    ``prints`` has one row per distinct fingerprint: node (a whole number), high
    and low. Two fingerprints are linked when they differ in at most ``radius``
    bits.

    Every fingerprint stands in a table by what each of several masks leaves of
    it, so linked fingerprints meet under some value. There each is compared
    with the ``reach`` nodes before it.
    Under values with more fingerprints, those outside the largest class are then
    compared with all others of another class. No link between classes is lost, and
    a group of near copies is never expanded into all of its pairs.
    """
    masked = F.xxhash64(F.col("high").bitwiseAND(F.col("mask.high")), F.col("low").bitwiseAND(F.col("mask.low")))
    tables = prints.select("node", "high", "low", F.explode(_masks(radius)).alias("mask")).select(
        "node", (F.shiftleft("mask.number", 24) + masked.bitwiseAND(F.lit(0xFFFFFF))).alias("block"))
    line = Window.partitionBy("block").orderBy("node")
    meetings = stored(tables.withColumn("n", F.count("*").over(Window.partitionBy("block"))).where("n > 1").withColumn(
        "before", F.collect_list("node").over(line.rowsBetween(-reach, -1))), "meetings")
    pairs = meetings.select("node", F.explode("before").alias("other")).select(
        F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    links = _links(pairs, prints, radius)
    found = stored(connected_components(links), "classes")

    crowds = meetings.where(F.col("n") > reach + 1).select("block", "node").join(
        found.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = crowds.groupBy("block", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("block").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                       F.count("*").alias("classes")).where("classes > 1").drop("classes")
    crowds = stored(crowds.join(mixed, "block").join(prints.select("node", "high", "low"), "node"), "crowds")
    strays = crowds.where("component != largest").select(
        "block", F.col("node").alias("a"), F.col("component").alias("a_class"), F.col("high").alias("a_high"), F.col("low").alias("a_low"))
    rest = stored(strays.join(crowds, "block").where(F.col("a_class") != F.col("component")).where(
        distance((F.col("a_high"), F.col("a_low")), (F.col("high"), F.col("low"))) <= radius).select(
        "a", F.col("node").alias("b")).distinct(), "links")
    if not rest.isEmpty():
        found = connected_components(links.unionByName(rest))
    return found.withColumnRenamed("id", "node")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 5000) -> DataFrame:
    """(bucket, id, text, next_id, next_text): each text with that of the next larger id; after the last comes the first.

    Rows are windowed in buckets of neighbouring ids. The first row of a bucket
    also visits the bucket before it, as the successor of its last row. Ids
    that crowd in one bucket make its sort longer, not wrong. Equal ids follow
    each other by text, and missing ids come first.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[id_col], F.lit(NO_ID)).alias("at"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    span = rows.agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    lo = span.lo or 0
    width = max(1, ((span.hi or 0) - lo + 1) // max(1, span.n // bucket_rows))
    rows = rows.withColumn("bucket", F.coalesce(F.floor((F.col("id") - lo) / width), F.lit(-1)))
    firsts = rows.groupBy("bucket").agg(F.min("at").alias("at"))
    line = Window.partitionBy(F.lit(0)).orderBy("bucket")
    before = F.coalesce(F.lag("bucket").over(line), F.max("bucket").over(Window.partitionBy(F.lit(0))))
    visits = broadcast_if_small(firsts.select("at", before.alias("host")), 1_000_000)
    guests = rows.join(visits, "at").select("id", "at", "text", F.col("host").alias("bucket"), F.lit(1).alias("guest"))
    order = Window.partitionBy("bucket").orderBy("guest", "at", "text")
    both = rows.select("id", "at", "text", "bucket", F.lit(0).alias("guest")).unionByName(guests)
    return (both.select("bucket", "id", "text", "guest", F.lead("id").over(order).alias("next_id"),
                        F.lead("text").over(order).alias("next_text")).where("guest = 0").drop("guest"))


def _long_parts(sha: Column) -> list[Column]:
    return [F.conv(F.substring(sha, 16 * i + 1, 16), 16, -10).cast("long").alias(f"sha{i}") for i in range(4)]


def _hex(part: Column) -> Column:
    return F.lower(F.lpad(F.hex(part), 16, "0"))


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """How far fingerprints move under a heavy edit, and how far apart unrelated texts lie.

    The edit replaces the last half of a text's characters, rounded down, by the
    beginning of the next document. One row per id: n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (share of equal
    bits, 0 to 1), near_class (the smallest id among the documents that
    :func:`near_classes` ties to this one, itself included) and class_size (their
    number). Missing texts count as empty. Rows repeated with one id give one row,
    and rows without id one together, whose class has no name if it is alone.
    Other columns are not read.
    """
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next(docs, id_col, text_col).select(
        "bucket", "id", "next_id", F.char_length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    carried = ["n_chars", "next_id", *[f"sha{i}" for i in range(4)]]
    texts = pairs.select("bucket", "id", "n_chars", "next_id", *_long_parts(F.sha2("edited", 256)),
                         F.posexplode(F.array("text", "edited")).alias("kind", "text"))
    # Rows already lie by bucket, so grouping by it as well adds up the votes where the texts are.
    prints = fingerprint_texts(texts, ["bucket", "id", "kind"], carried)
    own, other = F.col("kind") == 0, F.col("kind") == 1
    rows = prints.groupBy("bucket", "id").agg(*[F.max(c).alias(c) for c in carried], *[
        F.max(F.when(kind, F.col(c))).alias(name + c) for kind, name in ((own, ""), (other, "e_")) for c in ("high", "low")])
    rows = stored(rows.drop("bucket"), "fingerprints")
    following = rows.select(F.col("id").alias("next_id"), F.col("high").alias("n_high"), F.col("low").alias("n_low"))
    known = stored(rows.groupBy("high", "low").agg(F.min(F.coalesce("id", F.lit(NO_ID))).alias("node"), F.count("*").alias("n")), "prints")
    named = known.join(near_classes(known, radius), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("component").agg(F.sum("n").alias("class_size"), F.min(F.when(F.col("node") != NO_ID, F.col("node"))).alias("near_class"))
    # Documents alone in their class need no look-up.
    shared = stored(named.join(sizes.where("class_size > 1"), "component").select("high", "low", "near_class", "class_size"), "classes")
    joined = (rows.join(following, rows["next_id"].eqNullSafe(following["next_id"]), "left").drop(following["next_id"])
              .join(broadcast_if_small(shared), ["high", "low"], "left"))
    this = F.col("high"), F.col("low")

    def likeness(high: str, low: str) -> Column:
        return 1 - distance(this, (F.col(high), F.col(low))) / F.lit(float(BITS))

    return joined.select(
        F.col("id").alias(id_col), "n_chars", F.concat(*[_hex(F.col(f"sha{i}")) for i in range(4)]).alias("edited_sha256"),
        F.concat(_hex(this[0]), _hex(this[1])).alias("fingerprint"),
        F.concat(_hex(F.col("e_high")), _hex(F.col("e_low"))).alias("edited_fingerprint"),
        likeness("e_high", "e_low").alias("near_edited"), likeness("n_high", "n_low").alias("near_next"),
        F.coalesce("near_class", "id").alias("near_class"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def edit_sensitivity_job(spark, folder: str) -> DataFrame:
    """Fingerprints of every document before and after a heavy edit."""
    return edit_sensitivity(read_table(spark, folder, "documents"))
