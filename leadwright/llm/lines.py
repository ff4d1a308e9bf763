"""Line deduplication: a line goes if an earlier one is the same or nearly the same.

Lines are compared word by word, and longer lines may differ in more words. Near copies are
found by a join on segments. With at most k edits between two lines, one of k + 1 segments of
the shorter stands unchanged in the longer, shifted by a known few places. Pairs that share
such a segment are verified by their edit distance.

For this each word is coded as one character, so a segment is a plain substring and Spark's
levenshtein compares lines. Where two words of a pair share a character, the words themselves
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadwright.operators.joins import checked_broadcast

# One more word may differ from each of these numbers of words on.
EDIT_STEPS = (10, 30, 80)
# Lines of fewer words may differ in one character from this length on. In shorter ones that makes another word or number.
MIN_CHARS = 20


def shifts(longer_by: int, edits: int) -> range:
    """How far any part of a line can lie to the right in one that is longer_by longer."""
    spare = (edits - longer_by) // 2
    return range(-spare, longer_by + spare + 1)


def _is_long(words: Column, steps: tuple[int, ...]) -> Column:
    """Whether a line is compared by its words. Those of few words are compared by their characters."""
    return F.size(words) >= steps[0]


def short_code(line: Column, steps: tuple[int, ...]) -> Column:
    """Whether a line is compared by words, and a text with one character for each word or character to compare.

    Equal words have equal characters. Different words may share one, so lines that meet by their codes must be verified.
    """
    def letter(word: Column) -> Column:
        return F.call_function("chr", F.xxhash64(word).bitwiseAND(F.lit(127)))

    return _bound(F.split(line, " "), lambda words: F.struct(
        _is_long(words, steps).alias("by_words"),
        F.when(_is_long(words, steps), F.array_join(F.transform(words, letter), "")).otherwise(line).alias("code"),
    ))


def _cuts(steps: tuple[int, ...], min_chars: int) -> Column:
    """Every segment that a line is found under (own) or finds others by, with the sizes of the shorter line it is for.

    The shorter of two lines decides how many edits are allowed, and so how both are cut.
    """
    levels = [(True, edits, *sizes) for edits, sizes in enumerate(zip(steps, [*steps[1:], 2**31 - 1], strict=True), 1)]
    cuts = []
    for by_words, edits, least, below in [*levels, (False, 1, min_chars, 2**31 - 1)]:
        for longer_by in range(edits + 1):
            for i in range(edits + 1):
                for shift in shifts(longer_by, edits):
                    if abs(shift) <= i and abs(longer_by - shift) <= edits - i:
                        cut = {"for_words": by_words, "least": least, "below": below, "longer_by": longer_by, "i": i, "of": edits + 1, "shift": shift}
                        cuts.append(F.struct(*(F.lit(v).alias(k) for k, v in cut.items()), F.lit(longer_by == shift == 0).alias("own")))
    return F.array(*cuts)


def with_keys(lines: DataFrame, steps: tuple[int, ...], min_chars: int) -> DataFrame:
    """A row for each key of each line, given by its short code. Adds key and own.

    Two lines meet where a key of one is an own key of the other.
    """
    size = F.length("code") - F.col("cut.longer_by")
    start, end = (F.floor(size * i / F.col("cut.of")).cast("int") for i in (F.col("cut.i"), F.col("cut.i") + 1))
    segment = F.substring("code", start + 1 + F.col("cut.shift"), end - start)
    return lines.withColumn("cut", F.explode(_cuts(steps, min_chars))).where(
        (F.col("by_words") == F.col("cut.for_words")) & (size >= F.col("cut.least")) & (size < F.col("cut.below"))
    ).select(
        *(c for c in lines.columns if c not in ("by_words", "code")),
        F.xxhash64("by_words", size, "cut.i", segment).alias("key"), F.col("cut.own").alias("own"),
    )


def edits_within(a: Column, b: Column, edits: int) -> Column:
    """Whether two arrays of strings, whose sizes differ by `edits` at most, are that few edits apart.

    One step per item of b updates a band of 2 * edits + 1 rows held in the bits of two
    numbers: where the distance grows and where it falls from one row to the next.
    """
    pad = F.array_repeat(F.lit(""), edits)  # so that the band starts inside the line
    rows, text = F.concat(pad, a), F.concat(pad, b)
    top, mask = 2 * edits, (1 << (2 * edits + 1)) - 1

    def step(s: Column, c: Column) -> Column:
        j, up, down, n = s["j"], s["up"], s["down"], s["n"]
        match = F.lit(0).cast("long")
        for t in range(2 * edits + 1):
            match = match + F.when(F.get(s["rows"], j - edits + t) == c, F.lit(1 << t)).otherwise(F.lit(0))
        return F.struct(j, up, down, n, s["rows"], match.alias("match"))

    def advance(s: Column) -> Column:
        up, down, m = s["up"], s["down"], s["match"]
        diagonal = (m.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(m).bitwiseOR(down).bitwiseAND(F.lit(mask))
        return F.struct(s["j"], up, down, s["n"], s["rows"], diagonal.alias("same"))

    def turn(s: Column) -> Column:
        up, down, same, j = s["up"], s["down"], s["same"], s["j"]
        right = down.bitwiseOR(F.bitwise_not(same.bitwiseOR(up))).bitwiseAND(F.lit(mask))
        left = same.bitwiseAND(up)
        shifted = F.shiftright(same, 1)
        # Along the band's lowest diagonal, then along the last row.
        row = F.size(s["rows"]) - j - 1 + edits
        at_end = F.getbit(right, F.greatest(row, F.lit(0))) - F.getbit(left, F.greatest(row, F.lit(0)))
        n = s["n"] + F.when(row >= top, 1 - F.getbit(same, F.lit(top))).otherwise(at_end)
        return F.struct(
            (j + 1).alias("j"), left.bitwiseOR(F.bitwise_not(shifted.bitwiseOR(right))).bitwiseAND(F.lit(mask)).alias("up"),
            shifted.bitwiseAND(right).alias("down"), n.cast("int").alias("n"), s["rows"].alias("rows"),
        )

    def once(s: Column, c: Column) -> Column:
        return _bound(_bound(_bound(s, lambda x: step(x, c)), advance), turn)

    first = F.struct(
        F.lit(0).alias("j"), F.lit(((1 << (edits + 1)) - 1) << edits).cast("long").alias("up"),
        F.lit(0).cast("long").alias("down"), F.lit(edits).alias("n"), rows.alias("rows"),
    )
    return F.aggregate(text, first, once, lambda s: s["n"]) <= edits


def _distinct_lines(text: Column) -> Column:
    """Lines of a text without repeats. Blank lines all stay, marked by a leading line feed."""
    return F.array_distinct(F.transform(F.split(text, "\n"), lambda x, i: F.when(F.trim(x) == "", F.concat(F.lit("\n"), i)).otherwise(x)))


def _bound(value: Column, f) -> Column:
    """f of a value that is computed once, however often f uses it."""
    return F.get(F.transform(F.array(value), f), F.lit(0))


def _allowed(line: Column, steps: tuple[int, ...]) -> Column:
    """How many edits a line allows."""
    words = F.size(F.split(line, " "))
    return F.greatest(F.lit(1), sum(((words >= step).cast("int") for step in steps), F.lit(0)))


def _sketch(code: Column) -> Column:
    """One bit for each of 64 groups of characters: whether their number is odd. An edit turns two bits at most."""
    return F.aggregate(F.split(code, ""), F.lit(0).cast("long"), lambda s, u: s.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(u).bitwiseAND(F.lit(63)).cast("int"))))


def long_code(line: Column, steps: tuple[int, ...]) -> Column:
    """Like the short code, with a million characters, so that few lines have two words of one character."""
    def letter(word: Column) -> Column:
        # Ten bits in each half of a surrogate pair.
        return F.hex(F.xxhash64(word).bitwiseAND(F.lit(0x03FF03FF)).bitwiseOR(F.lit(0xD800DC00)))

    words = F.split(line, " ")
    return F.when(_is_long(words, steps), F.decode(F.unhex(F.array_join(F.transform(words, letter), "")), "UTF-16BE")).otherwise(line)


def _alike(pairs: DataFrame, steps: tuple[int, ...]) -> DataFrame:
    """Pairs of lines that are as few edits apart as allowed. Both have a line and its long code."""
    # Codes are never further apart than their lines.
    close = pairs.where(F.call_function("levenshtein", F.col("code"), F.col("code2"), F.col("allowed")) >= 0)
    a, b = F.split("line", " "), F.split("line2", " ")
    by_words = _is_long(a, steps)
    # They are just as far apart if no two words of the pair share a character.
    exact = F.size(F.array_union(a, b)) == F.size(F.array_union(F.split("code", ""), F.split("code2", "")))
    result = F.lit(False)
    for edits in range(1, len(steps) + 1):
        result = F.when(F.col("allowed") == edits, edits_within(a, b, edits)).otherwise(result)
    return close.where(F.when(~by_words | exact, True).otherwise(result))


def _near_lines(firsts: DataFrame, documents: DataFrame, steps: tuple[int, ...], min_chars: int) -> DataFrame:
    """(row, at) of each distinct line that is a few edits from an earlier distinct line."""
    # Most lines share no segment with any other. Only the rest are looked at again.
    by_key = Window.partitionBy("key")
    met = with_keys(firsts, steps, min_chars).withColumn("own", F.col("own").cast("int")).withColumns(
        {"lines": F.count(F.lit(1)).over(by_key), "owners": F.sum("own").over(by_key)}
    )
    wanted = met.where("lines > 1 and owners > 0").select("row", "at").distinct().groupBy(F.col("row").alias("r")).agg(F.collect_list("at").alias("ats")).checkpoint()
    lines = documents.join(checked_broadcast(wanted), F.col("row") == F.col("r")).select("doc_id", "row", _distinct_lines(F.col("text")).alias("lines"), "ats").select(
        F.inline(F.transform("ats", lambda i: F.struct(F.struct("doc_id", "row", i.alias("at")).alias("id"), F.col("lines")[i].alias("line"))))
    )
    lines = lines.select("id", "line", _allowed(F.col("line"), steps).alias("edits"), short_code(F.col("line"), steps).alias("short")).select(
        "id", "line", "edits", "short.*", _sketch(F.col("short.code")).alias("sketch"), long_code(F.col("line"), steps).alias("long_code")
    ).checkpoint()
    probes = with_keys(lines.select("id", "edits", "sketch", "by_words", "code"), steps, min_chars)
    owners, probes = probes.where("own").drop("own"), probes.drop("own")

    def met_earlier(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Lines that share a key with an earlier one, where their sketches let them be near."""
        pairs = later.join(earlier.toDF("id2", "edits2", "sketch2", "key"), "key")
        allowed = F.least("edits", "edits2")
        return pairs.where((F.col("id") > F.col("id2")) & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("sketch2"))) <= 2 * allowed)).select("id", "id2", allowed.alias("allowed"))

    def near(pairs: DataFrame) -> DataFrame:
        coded = lines.select("id", "line", F.col("long_code").alias("code"))
        both = pairs.distinct().join(coded, "id").join(coded.toDF("id2", "line2", "code2"), "id2")
        return _alike(both, steps).select("id").distinct()

    # Large families mostly lie around their first line. With those found, few lines are left to compare with all.
    leaders = owners.groupBy("key").agg(F.min(F.struct("id", "edits", "sketch")).alias("first")).select("first.*", "key")
    found = near(met_earlier(probes, leaders)).checkpoint()
    left = lines.join(found, "id", "left_anti").select("id")
    pairs = met_earlier(probes.join(left, "id", "left_semi"), owners).union(met_earlier(owners.join(left, "id", "left_semi"), probes))
    return found.union(near(pairs)).select("id.row", "id.at")


def drop_repeated_lines(documents: DataFrame, steps: tuple[int, ...] = EDIT_STEPS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each document's text without the lines that an earlier document or line already has.

    documents has doc_id and text; other columns are kept. Lines come in order of doc_id,
    then of their place in the text. A line goes if an earlier one is equal or near. Lines of
    steps[0] words or more are near if as few words are inserted, deleted or replaced as there
    are steps up to the words of the shorter line. Lines of fewer words are near if both have
    min_chars characters and one character is inserted, deleted or replaced. Blank lines stay.
    Rows that repeat an id and its text count as one document, so they all keep the same lines.
    Adds n_lines (lines that aren't blank) and n_removed. A null text stays null and has no lines.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = rows.select("doc_id", "row", F.posexplode(_distinct_lines(F.col("text"))).alias("at", "line")).where(
        ~F.startswith("line", F.lit("\n"))
    ).select("doc_id", "row", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "line")
    by_line = lines.withColumn("short", short_code(F.col("line"), steps)).groupBy("h1", "h2")
    coded = by_line.agg(F.min(F.struct("doc_id", "row", "at", "short")).alias("first")).select("first.row", "first.at", "first.short.*")
    firsts = lines.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count(F.lit(1)).alias("n")
    ).select("h1", "h2", "n", "first.*")
    near = _near_lines(coded, rows, steps, min_chars).select("row", "at", F.lit(True).alias("near"))
    gone = firsts.select("h1", "h2", "n", "row", "at").join(near, ["row", "at"], "left").where("n > 1 or near").select(
        "h1", "h2", "near", F.struct("row", "at").alias("first")
    )
    dropped = lines.select("h1", "h2", "row", "at").join(gone, ["h1", "h2"]).where(
        F.coalesce("near", F.lit(False)) | (F.struct("row", "at") != F.col("first"))
    ).groupBy("row").agg(F.collect_set("at").alias("dropped"))

    own = F.col("_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda i: F.when(F.startswith(own[i], F.lit("\n")), F.lit("")).otherwise(own[i])), "\n")
    full = F.size(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")).cast("long")
    left = F.size(F.filter(F.transform(kept, lambda i: own[i]), lambda x: ~F.startswith(x, F.lit("\n")))).cast("long")
    others = [F.col(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    return documents.withColumn("_row", F.xxhash64("doc_id", "text")).join(
        dropped.select(F.col("row").alias("_row"), F.col("dropped").alias("_dropped")), "_row", "left"
    ).withColumn("_lines", _distinct_lines(F.col("text"))).select(
        *others, F.when(F.col("text").isNotNull(), text).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(full).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(full - left).alias("n_removed"),
    )


def lines_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without repeated lines, and how many it lost."""
    return drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
