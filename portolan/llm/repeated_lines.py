"""Removal of lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join over the lines' distinct words. Two sets that share four fifths of their union share a word
among the first few of either, in any common order. Ordering words by rarity makes those first few rare ones, so few lines
meet. Pairs that the sizes or the places of the shared word rule out are dropped, and the rest compare all their words.

A line goes if any earlier line is that similar, so one such line is enough. Lines are first compared with the earliest
line under each of their first words; only those that stay are then compared with all earlier ones. That keeps the
cost of large families of copies near their size. Lines of up to three words are only similar to lines of the same words,
which are found without the join. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.passages import first_texts
from portolan.llm.stored import stored
from portolan.session import prepare

PERCENT = 80
#: A set of fewer words than this is only similar to an equal one, as a single further word brings it below PERCENT.
JOINED_WORDS = -(-PERCENT // (100 - PERCENT))
#: Words are counted in this many slots, a byte each. Sharing a slot only makes a word look more frequent than it is.
SLOTS = 1 << 20
#: Magnitude up to which a word is rare enough to compare all lines that have it among their first words: below 512 uses.
RARE = 9
#: Distinct words from which a line's sketch has 256 bits instead of 128.
LONG = 100
SKETCH = ("low", "high", "low_part", "high_part")
_SPACE = r"[\x20\x09-\x0D]+"


def _words(line: Column) -> Column:
    """64-bit hashes of a line's distinct words."""
    hashes = F.transform(F.split(line, _SPACE), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _slot(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(SLOTS))


def _frequency(texts: DataFrame) -> Column:
    """The magnitude of each slot's count, from 1, as one binary value of SLOTS bytes.

    A subquery hands it to the tasks. As a literal it would stand in the text of every plan, which the driver keeps.
    """
    # The outer form spares a filter that would split every text a second time.
    words = texts.select(F.explode_outer(F.split("text", _SPACE)).alias("word")).select(_slot(F.xxhash64("word")).alias("slot"))
    counts = words.union(texts.sparkSession.range(SLOTS)).groupBy("slot").agg(F.length(F.bin(F.count("*"))).alias("size"))

    def joined(rows: DataFrame, at: str, text: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, "size"))), lambda s: text(s["size"])), "").alias("size")

    blocks = counts.groupBy(F.floor(F.col("slot") / 1024).alias("block")).agg(joined(counts, "slot", F.char))
    return stored(blocks.agg(joined(blocks, "block", lambda size: size).cast("binary").alias("sizes"))).scalar()


def _ordered(line: Column, frequency: Column) -> Column:
    """Numbers for a line's distinct words, rare ones first: the magnitude of their frequency above 56 bits of their hash."""

    def number(h: Column) -> Column:
        size = F.ascii(F.substring(frequency, (_slot(h) + 1).cast("int"), 1).cast("string"))
        return F.shiftleft(size.cast("long"), 56).bitwiseOR(h.bitwiseAND((1 << 56) - 1))

    return F.sort_array(F.transform(_words(line), number))


def _extra(words: Column) -> Column:
    """How many words a line may have that a similar one lacks."""
    return F.floor(F.size(words) * (100 - PERCENT) / 100).cast("int")


def _keys(words: Column) -> Column:
    """What similar lines meet under: ``key``, the place ``at`` of its first word, and the word ``before`` it.

    The first word that two similar lines share is among the first few of either. Rare words are keys of their own. The
    second word they share is at most one place further on, so a frequent word is split by the words after it. Two lines
    with the same word before a common key also meet under an earlier key, so they need no comparison under this one. For
    a split word that is the word before the second one, unless the two are neighbours.
    """
    extra = _extra(words)

    def of(word: Column, at: Column) -> Column:
        def entry(key: Column, before: Column) -> Column:
            return F.struct(at.alias("at"), key.alias("key"), before.alias("before"))

        after, previous = F.slice(words, at + 2, extra + 1 - at), F.get(words, at - 1)
        return F.when(F.shiftright(word, 56) <= RARE, F.array(entry(F.hash(word), previous))).otherwise(F.transform(
            after, lambda other, i: entry(F.hash(word, other), F.when(i == 0, previous).otherwise(F.get(words, at + i)))))

    return F.flatten(F.transform(F.slice(words, F.lit(1), extra + 1), of))


def _parity(words: Column, bits: int, value: int) -> Column:
    """64 bits, each set if an odd number of words falls on it; counts only words whose masked ``bits`` have ``value``."""
    one = F.lit(1).cast("long")
    return F.aggregate(F.filter(words, lambda w: w.bitwiseAND(bits) == value), F.lit(0).cast("long"), lambda found, w: found.bitwiseXOR(
        F.call_function("shiftleft", one, w.bitwiseAND(63).cast("int"))))


def _sketch(words: Column) -> list[Column]:
    """Parities of both halves of a line's words and, for LONG lines, of half of each half.

    Bits that differ between two lines are never more than the words that only one of them has, and about half of all
    bits differ between unrelated lines, however long. So longer lines need more bits to be told apart.
    """
    quarter = [F.when(F.size(words) >= LONG, _parity(words, 192, 128 + half)).otherwise(F.lit(0).cast("long")) for half in (0, 64)]
    return [c.alias(name) for c, name in zip((_parity(words, 64, 0), _parity(words, 64, 64), *quarter), SKETCH)]


def _may_match(later: str, earlier: str) -> Column:
    """Whether sizes, the words before and after a shared one, and sketches leave enough words to have in common.

    A negative size rules out the later line.
    """
    n_a, n_b = F.col(f"{later}.n"), F.abs(F.col(f"{earlier}.n"))
    at_a, at_b = F.col(f"{later}.at"), F.col(f"{earlier}.at")
    low, high, low_part, high_part = (F.col(f"{later}.{name}").bitwiseXOR(F.col(f"{earlier}.{name}")) for name in SKETCH)
    differ = F.when(F.least(n_a, n_b) < LONG, F.bit_count(low) + F.bit_count(high)).otherwise(
        F.bit_count(low.bitwiseXOR(low_part)) + F.bit_count(low_part) + F.bit_count(high.bitwiseXOR(high_part)) + F.bit_count(high_part))
    most = F.least(at_a, at_b) + F.least(n_a - at_a, n_b - at_b)
    return ((100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & ((100 + PERCENT) * most >= PERCENT * (n_a + n_b))
            & ((100 + PERCENT) * differ <= (100 - PERCENT) * (n_a + n_b)))


def _places(pairs: DataFrame, earlier: str, later: str) -> DataFrame:
    """The distinct pairs of places of two lines."""
    return stored(pairs.select(*[F.struct(f"{line}.doc_id", f"{line}.number").alias(name) for line, name in (
        (earlier, "earlier"), (later, "later"))]).distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct ``later`` places whose words match those of an ``earlier`` one."""
    places = pairs.select("earlier").union(pairs.select("later")).toDF("place").distinct()
    wanted = places.groupBy("place.doc_id").agg(F.collect_set("place.number").alias("numbers"))
    lines = texts.join(wanted, "doc_id").select("doc_id", "numbers", F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
    words = stored(lines.where(F.array_contains("numbers", F.col("number"))).select(
        F.struct("doc_id", "number").alias("place"), _words(F.col("line")).alias("words")))
    both = pairs.join(words.toDF("earlier", "a"), "earlier").join(words.toDF("later", "b"), "later")
    common = F.size(F.array_intersect("a", "b"))
    return both.where((100 + PERCENT) * common >= PERCENT * (F.size("a") + F.size("b"))).select("later").distinct()


def repeated_lines(texts: DataFrame) -> DataFrame:
    """doc_id and ``number`` (from 0) of every line that has an earlier similar one.

    ``texts`` has doc_id (not null, each once or with equal texts) and text (not null).
    """
    counted = texts.select("doc_id", "text", _frequency(texts).alias("frequency"))
    ordered = counted.select("doc_id", F.transform(F.split("text", "\n"), lambda line: _ordered(line, F.col("frequency"))).alias("lines"))
    lines = ordered.select("doc_id", F.posexplode_outer("lines").alias("number", "words"))
    # 32 bits name a word or two well enough to find lines; what they find is compared word by word.
    sets = stored(lines.where(F.size("words") > 0).select(
        "doc_id", "number", F.size("words").alias("n"), F.xxhash64("words").alias("key"),
        *_sketch(F.col("words")),
        F.when(F.size("words") >= JOINED_WORDS, _keys(F.col("words"))).alias("keys")))

    place = F.struct("doc_id", "number")
    firsts = sets.groupBy("key").agg(F.min(place).alias("first"))
    marked = stored(sets.join(firsts, "key").withColumn("copy", place != F.col("first")).drop("first", "key"))
    copies, distinct = marked.where("copy").select(place.alias("place")), marked.where(~F.col("copy") & (F.col("n") >= JOINED_WORDS)).drop("copy")

    # Most members of a family of near-copies go here, each by one comparison or a few.
    line = F.struct("doc_id", "number", "n", "at", *SKETCH).alias("line")
    under_key = distinct.select("doc_id", "number", "n", *SKETCH, F.inline("keys")).select("key", line)
    compared = under_key.withColumn("first", F.min("line").over(Window.partitionBy("key")))
    pairs = compared.where((F.col("line") > F.col("first")) & _may_match("line", "first"))
    gone = stored(_confirmed(_places(pairs, "first", "line"), texts))

    # Whoever stays is compared with all earlier lines under all its first words. Lines that are gone only serve as
    # earlier ones. Their negative size says so, and lets both sides of the join read the same shuffled rows.
    known = distinct.join(gone.select("later.*", F.lit(-1).alias("sign")), ["doc_id", "number"], "left")
    entries = known.withColumn("n", F.col("n") * F.coalesce("sign", F.lit(1))).select(
        "doc_id", "number", "n", *SKETCH, F.inline("keys"))
    x, y = entries.alias("x"), entries.alias("y")
    earlier = F.struct("y.doc_id", "y.number") < F.struct("x.doc_id", "x.number")
    new = F.coalesce(F.col("x.before") != F.col("y.before"), F.lit(True))
    others = x.join(y, (F.col("x.key") == F.col("y.key")) & earlier & new & _may_match("x", "y"))
    more = _confirmed(_places(others, "y", "x"), texts)
    return stored(copies.union(gone).union(more).select("place.*"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their number in the new column ``n_removed_lines``.

    Words are what spaces separate, so a line in a script without spaces is one word and goes if it repeats exactly. Lines
    without words stay, as they repeat nothing. Lines end at U+000A. Earlier means a smaller doc_id, or the same document and a line further up; what counts is the
    input, not what is left of it. Null texts and rows without a doc_id stay as they are. Rows that repeat a doc_id and
    its text are one document; where the texts differ, one text is that document, and the other rows stay whole.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    texts, clashing = first_texts(rows)
    gone = repeated_lines(texts).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("number").alias("_gone"))
    gone = gone.join(clashing.select(F.col("doc_id").alias("_id"), "own"), "_id", "left")
    nested = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    found = nested.join(gone, "_id", "left")
    changed = F.col("_gone").isNotNull() & (F.col("own").isNull() | (F.col("own") == F.xxhash64("_row.text")))
    kept = F.filter(F.split("_row.text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("_row.text"))
    removed = F.when(changed, F.size("_gone")).otherwise(0).cast("long")
    return found.select(*[(text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns if c != "n_removed_lines"],
                        removed.alias("n_removed_lines"))
