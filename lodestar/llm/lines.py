"""Removing repeated and nearly repeated lines across documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.storage import store

#: Characters (UTF-16 units) in a shingle; shorter lines only match exactly.
SHINGLE = 8
#: Lines are near copies from this Jaccard similarity of their shingle sets on.
SIMILARITY = 0.8
#: Signature values per band, and bands. Lines at the least similarity meet in some band with a chance of 98.6 %.
ROWS, BANDS = 3, 6
#: How often lines that meet others are put into further bands, so that near copies among them seldom miss each other.
AGAIN = 1
#: Keys of at most this many lines (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_LINES = 4_000_000
#: Bands with more lines than this outside their largest group are searched by shingles and not pair by pair.
CROWD = 1000
#: How often lines that are still apart are compared with another one of their band before all pairs are.
TURNS = 2
#: Words of 64 bits in the sketch of a line's shingles, for lines that meet by a shingle or in a band; powers of two.
SKETCH, PAIR_SKETCH = 4, 8


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(at, line_no, line, line_id)`` of every line that isn't blank; ``at`` tells documents apart."""
    at = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("at")
    rows = docs.where(F.col(key).isNotNull()).select(at, F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return rows.where(F.col("line").rlike("[^ \\t\\x0B\\f\\r]")).withColumn("line_id", F.xxhash64("line"))


def _shingle(units: Column, at: Column) -> Column:
    """The hash of the shingle that starts at a byte of a line in UTF-16, counted from one."""
    return F.xxhash64(F.substring(units, at, F.lit(2 * SHINGLE)))


def _half(shingle: Column) -> Column:
    return F.shiftright(shingle, 32).cast("int")


def _signature(h: str) -> list[Column]:
    """Aggregates halves of shingle hashes to a line's signature."""
    count = ROWS * BANDS
    masks = [int((k + 0.5) * (1 << 32) / count) ^ (k * 0x2C1B3C6D & 0x00FFFFFF) for k in range(count)]
    signed = [m - (1 << 32) if m >> 31 else m for m in masks]
    return [F.min(F.col(h).bitwiseXOR(F.lit(m))).alias(f"m{k}") for k, m in enumerate(signed)]


def _keys(turn: int) -> Column:
    """The bands of a signature; every turn puts its values together in another way."""
    values = lambda b: [f"m{r * BANDS + (b + r * turn) % BANDS}" for r in range(ROWS)]
    return F.array(*[F.xxhash64(F.lit(turn * BANDS + b), *values(b)) for b in range(BANDS)])


def _bands(lines: DataFrame) -> DataFrame:
    """``(band, line_id)``: the keys under which similar lines meet.

    Each signature value is the shingle hash that is smallest after flipping
    a fixed set of its bits, so one hash per shingle serves all values. A band
    takes its values from distant sets, as neighbouring ones often agree. The
    values are found by an aggregation that finishes inside the task for
    every line, before anything is shuffled.
    """
    places = F.sequence(F.lit(1), F.octet_length("units") - 2 * SHINGLE + 1, F.lit(2))
    shingles = (
        lines.select("line_id", F.encode("line", "UTF-16BE").alias("units"))
        .where(F.octet_length("units") >= 2 * SHINGLE)
        .select("line_id", "units", F.explode(places).alias("i"))
        .select("line_id", _half(_shingle(F.col("units"), F.col("i"))).alias("h"))
    )
    return shingles.groupBy("line_id").agg(*_signature("h")).select("line_id", F.explode(_keys(0)).alias("band"))


def _shingles(line: str) -> Column:
    """The set of a line's shingle hashes."""
    # The outer transform names the encoded line, which is then encoded once and not for every shingle.
    last = lambda units: F.greatest(F.octet_length(units) - 2 * SHINGLE + 1, F.lit(1))
    hashes = lambda units: F.transform(F.sequence(F.lit(1), last(units), F.lit(2)), lambda i: _shingle(units, i))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-16BE")), hashes)[0])


def _alike(shared: Column, sizes: Column) -> Column:
    """Whether two sets are near copies that share so many elements and whose sizes add up to ``sizes``."""
    return shared >= SIMILARITY * (sizes - shared)


def _possible(size: str, other: str, unlike: Column) -> Column:
    """Whether two sets of these sizes that differ in at least ``unlike`` elements can be near copies."""
    sizes = F.col(size) + F.col(other)
    return _alike(F.least(size, other, (sizes - unlike) / 2), sizes)


def _links(groups: DataFrame) -> DataFrame:
    """Groups as links from every line to its root."""
    return groups.select(F.col("node").alias("line_id"), F.col("root").alias("hub"))


def _sketch(words: int) -> Column:
    """Aggregates the column ``shingle`` to bits, each saying whether an odd number of shingles fall to it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("shingle").bitwiseAND(63).cast("int"))
    part = F.shiftright("shingle", 6).bitwiseAND(words - 1)
    return F.array(*[F.bit_xor(F.when(part == k, bit).otherwise(F.lit(0).cast("long"))) for k in range(words)])


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(line_id, hub)`` whose exact Jaccard similarity makes them near copies."""
    both = pairs.join(texts, "line_id").join(texts.select(F.col("line_id").alias("hub"), F.col("line").alias("hub_line")), "hub")
    sets = both.select("line_id", "hub", _shingles("line").alias("a"), _shingles("hub_line").alias("b"))
    return sets.where(_alike(F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b"))).select("line_id", "hub")


def _common(lines: DataFrame) -> DataFrame:
    """Every line with its ``common`` shingles, those that lines of other roots have too, rarest first.

    ``size`` counts all shingles of the line and ``own`` the others. ``sketch``
    holds a few bits, each of which says whether an odd number of common
    shingles fall to it. Two sets differ in at least as many shingles as
    their sketches differ in bits.
    """
    rows = lines.select("line_id", "root", _shingles("line").alias("set"))
    rows = rows.select("line_id", "root", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    same = Window.partitionBy("shingle")
    rows = rows.select("*", F.count(F.lit(1)).over(same).alias("n"), F.min("root").over(same).alias("low"), F.max("root").over(same).alias("high"))
    found = rows.where(F.col("low") != F.col("high")).groupBy("line_id", "root", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"), _sketch(SKETCH).alias("sketch")
    )
    return found.withColumn("own", F.col("size") - F.size("common"))


def _candidates(lines: DataFrame) -> DataFrame:
    """Pairs ``(line_id, hub, unlike)`` of lines with different roots, among them all that are near copies.

    ``lines`` has the columns ``line_id``, ``line`` and ``root``. With the
    shingles of every line in one common order, near copies share some of
    their first few: so many that they can still be near copies if all later
    ones are equal. Rare shingles come first, so lines that only have a
    common template alike seldom become a pair. The smaller of two near copies
    lacks so little of the larger that a shorter beginning of it suffices.

    Lines that share several shingles in a row meet at the first of these
    only. They become a pair if neither the shingles before that one nor the
    least number of shingles in which they differ rules out near copies;
    ``unlike`` is this number's share in all their shingles.
    """
    size = F.col("size")
    # So many of the last shingles can be left out of a beginning that a larger or a smaller near copy has to meet.
    spare = lambda least: F.greatest(F.ceil(size * least - 1e-9) - 1, F.lit(0)).cast("int")
    rest, later = spare(SIMILARITY), spare(2 * SIMILARITY / (1 + SIMILARITY))
    begun = _common(lines).withColumn("beginning", F.slice("common", F.lit(1), F.greatest(size - rest - F.col("own"), F.lit(0))))
    rows = begun.select("*", F.posexplode("beginning").alias("at", "entry")).select(
        "line_id", "root", "size", "own", *[F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH)], "entry.shingle",
        # The shingles from this one on.
        (size - F.col("own") - F.col("at")).alias("left"),
        (F.col("own") + F.col("at") < size - later).alias("short"),
        F.coalesce(F.get("beginning", F.col("at") - 1)["shingle"], "line_id").alias("before"),
    )
    rows = store(rows)
    # Lines of the most frequent root are paired with the others only, so a large group costs no more than its lines.
    roots = rows.rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    main = roots.agg(F.max(F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots")).where(F.col("roots") > 1)
    main = main.select("shingle", F.col("main.root").alias("main"))
    shared = store(rows.rows.join(main, "shingle").withColumn("apart", F.col("root") != F.col("main")).drop("main"))
    rows.drop()
    a, b = shared.rows.where("short").alias("a"), shared.rows.alias("b")
    smaller = F.struct("a.size", "a.line_id") < F.struct("b.size", "b.line_id")
    sizes = F.col("a.size") + F.col("b.size")
    unlike = F.col("a.own") + F.col("b.own")
    for k in range(SKETCH):
        unlike += F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}")))
    met = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.root") != F.col("b.root"))
        & (F.col("a.before") != F.col("b.before"))
        & smaller
        & _alike(F.least("a.size", "a.left", "b.left"), sizes)
        & _alike((sizes - unlike) / 2, sizes)
    )
    both = [F.col("a.line_id").alias("line_id"), F.col("b.line_id").alias("hub"), (unlike / sizes).alias("unlike")]
    pairs = store(a.where("apart").join(b, met).select(*both).union(a.where("not apart").join(b.where("apart"), met).select(*both)).distinct())
    shared.drop()
    return pairs.rows


def _meeting(bands: DataFrame) -> DataFrame:
    """The lines that share a band with others, and the smallest of each band as ``hub``."""
    same = Window.partitionBy("band")
    met = bands.select("band", "line_id", F.min("line_id").over(same).alias("hub"), F.max("line_id").over(same).alias("last"))
    return met.where(F.col("hub") != F.col("last")).drop("last")


def _sketches(texts: DataFrame) -> DataFrame:
    """Every line's number of shingles as ``size``, their ``sketch`` as in :func:`_common`, and the line's signature."""
    shingles = texts.select("line_id", F.explode(_shingles("line")).alias("shingle")).withColumn("h", _half(F.col("shingle")))
    return shingles.groupBy("line_id").agg(F.count(F.lit(1)).cast("int").alias("size"), _sketch(PAIR_SKETCH).alias("sketch"), *_signature("h"))


def _unlike(a: str, b: str, words: int) -> Column:
    """The number of bits in which two sketches differ."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(words)), F.lit(0))


def _compared(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The near copies among pairs ``(line_id, hub)``; only those that their sketches allow are compared in full."""
    hubs = sketches.select(F.col("line_id").alias("hub"), F.col("size").alias("hub_size"), F.col("sketch").alias("hub_sketch"))
    both = pairs.join(sketches, "line_id").join(hubs, "hub")
    return _verified(both.where(_possible("size", "hub_size", _unlike("sketch", "hub_sketch", PAIR_SKETCH))).select("line_id", "hub"), texts)


def _mixed(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The lines of bands that hold several groups, with their ``root``; two lines alone have been compared.

    ``apart`` marks lines outside the band's largest group, and ``others`` counts them.
    """
    rooted = met.select("band", "line_id").join(groups, F.col("line_id") == F.col("node"), "left").select("band", "line_id", F.coalesce("root", "line_id").alias("root"))
    sizes = rooted.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
    sizes = sizes.agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where((F.col("n") > F.col("main.n")) & (F.col("n") > 2))
    rows = rooted.join(sizes.select("band", F.col("main.root").alias("main"), (F.col("n") - F.col("main.n")).alias("others")), "band")
    return store(rows.withColumn("apart", F.col("root") != F.col("main")).drop("main")).rows


def _neighbours(mixed: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``(line_id, hub, unlike)`` of lines that share a band but no group, unless their sketches rule out near copies."""
    rows = mixed.join(sketches, "line_id")
    a, b = rows.where("apart").alias("a"), rows.alias("b")
    unlike = _unlike("a.sketch", "b.sketch", PAIR_SKETCH)
    met = (
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.root") != F.col("b.root"))
        & (~F.col("b.apart") | (F.col("a.line_id") < F.col("b.line_id")))
        & _possible("a.size", "b.size", unlike)
    )
    share = unlike / (F.col("a.size") + F.col("b.size"))
    return a.join(b, met).select(F.col("a.line_id").alias("line_id"), F.col("b.line_id").alias("hub"), share.alias("unlike")).distinct()


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``(line_id, hub)`` that join all near copies among the lines that meet in a band.

    In every band each line is first compared with the smallest of those it
    meets there, then with a few others if their groups still differ. This
    joins most near copies at a cost that grows with the number of lines.
    Where a band still holds lines of different groups, all pairs of these
    are compared by their sketches, and in full where the sketches allow near
    copies. Bands with very many lines outside their largest group are
    searched by their rare shingles instead, so that no band costs the square
    of its lines. Each link is an exact Jaccard similarity.
    """
    met = store(_meeting(_bands(lines))).rows
    wanted = store(met.select("line_id").distinct()).rows
    small = wanted.count() <= BROADCAST_LINES
    texts = lines.select("line_id", "line").join(F.broadcast(wanted) if small else wanted, "line_id", "left_semi")
    texts = store(texts.groupBy("line_id").agg(F.first("line").alias("line"))).rows
    sketches = store(_sketches(texts)).rows
    further = [sketches.select("line_id", F.explode(_keys(turn)).alias("band")) for turn in range(1, 1 + AGAIN)]
    met = store(reduce(DataFrame.union, [met, *[_meeting(bands) for bands in further]])).rows
    sketches = sketches.select("line_id", "size", "sketch")
    pairs = met.where(F.col("line_id") != F.col("hub")).select("line_id", "hub").distinct()
    groups = connected_components(_compared(pairs, sketches, texts), "line_id", "hub").rows
    mixed = _mixed(met, groups)
    for turn in range(TURNS):
        if mixed.isEmpty():
            return _links(groups)
        hubs = mixed.groupBy("band").agg(F.min(F.struct(F.xxhash64("line_id", F.lit(turn)), "line_id", "root")).alias("hub"))
        pairs = mixed.join(hubs, "band").where(F.col("root") != F.col("hub.root")).select("line_id", F.col("hub.line_id").alias("hub")).distinct()
        groups = connected_components(_links(groups).union(_compared(pairs, sketches, texts)), "line_id", "hub").rows
        mixed = _mixed(mixed, groups)
    crowded = F.col("others") > CROWD
    pairs = _neighbours(mixed.where(~crowded), sketches)
    unsettled = mixed.where(crowded).select("line_id", "root").distinct()
    if not unsettled.isEmpty():
        pairs = pairs.union(_candidates(unsettled.join(texts, "line_id")))
    pairs = store(pairs).rows
    # The likeliest link of every line joins most groups, and pairs within a group need no comparison.
    likeliest = pairs.groupBy("line_id").agg(F.min(F.struct("unlike", "hub"))["hub"].alias("hub"))
    likeliest = likeliest.union(pairs.groupBy("hub").agg(F.min(F.struct("unlike", "line_id"))["line_id"].alias("line_id")).select("line_id", "hub"))
    groups = connected_components(_links(groups).union(_verified(likeliest.distinct(), texts)), "line_id", "hub").rows
    for end in ("line_id", "hub"):
        roots = groups.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        pairs = pairs.join(roots, end, "left").withColumn(f"{end}_root", F.coalesce(f"{end}_root", end))
    further = pairs.where(F.col("line_id_root") != F.col("hub_root")).select("line_id", "hub").distinct()
    return _links(groups).union(_verified(further, texts))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one line of every group of equal or nearly equal lines.

    Links between near copies are followed to whole groups, and of each group
    the line in the document with the smallest key stays, the first one
    there. All rows and columns are returned, with the text made of the lines
    that stay, and the columns ``n_lines`` and ``n_removed``. Blank lines
    always stay. Null and empty texts and rows with a null key are left as
    they are. Rows that repeat a key and text count as one document.
    """
    lines = _lines(docs, key, text)
    groups = connected_components(similar_lines(lines), "line_id", "hub").rows
    places = lines.select("at", "line_no", "line_id")
    places = places.join(groups, F.col("line_id") == F.col("node"), "left").select(
        F.struct("at.key", "line_no", "at.text").alias("place"), F.coalesce("root", "line_id").alias("root")
    )
    places = store(places).rows
    first = places.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = first.where(F.col("first") != F.col("last")).select("root", "first")
    removed = (
        places.join(repeated, "root")
        .where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.key").alias("_key"), F.col("place.text").alias("_text"))
        .agg(F.collect_set("place.line_no").alias("_gone"))
    )
    gone = F.coalesce("_gone", F.array().cast("array<int>"))
    marks = F.map_from_arrays(gone, gone)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.map_contains_key("_marks", i)), "\n")
    joined = docs.join(removed, (F.col(key) == F.col("_key")) & (F.xxhash64(text) == F.col("_text")), "left")
    return joined.withColumn("_marks", marks).select(
        *[F.when(F.size("_marks") > 0, kept).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
        F.size("_marks").alias("n_removed"),
    )
