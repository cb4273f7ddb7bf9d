"""Remove runs of lines that other texts already have, whatever stands around them.

Everything here is a DataFrame expression that runs inside the JVM.  Texts meet
what was found in them by merge joins at every size, because the findings grow
with the corpus and one chunk may be in a third of all texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Lines with text in a chunk, on average.
BOUNDARY_EVERY = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in an array expression."""
    return F.transform(F.array(value), body)[0]


def _digest(text: Column) -> Column:
    """A hash that brings possible copies together; only their bytes decide."""
    return F.xxhash64(text)


def _joined(text: Column, first: Column, last: Column) -> Column:
    """The lines from ``first`` to ``last`` as they stand in the text."""
    return F.array_join(F.slice(text, first, last - first + 1), "\n")


def _chunks(lines: Column) -> Column:
    """Chunks of lines as ``first, last, digest`` and ``pairs``, their neighbouring lines in the same form.

    A rolling hash over the hashes of two lines puts a boundary between them
    where it is divisible by BOUNDARY_EVERY.  A boundary thus depends on the
    lines beside it alone, and a passage has the same inner chunks in every text.
    The last pair of a chunk reaches to the first line of the next one.

    Lines of white space only belong to what is around them and never start or
    end it, so that paragraphs stay apart where a passage between them goes.
    """
    def piece(text: Column, first: Column, last: Column) -> list[Column]:
        return [first.alias("first"), last.alias("last"), _digest(_joined(text, first, last)).alias("digest")]

    def pairs(text: Column, places: Column) -> Column:
        return F.transform(F.slice(places, 2, F.size(places)), lambda last, i: F.struct(*piece(text, places[i], last)))

    def boundary(hashes: Column, i: Column) -> Column:
        before = hashes[i - 1]
        rolled = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(hashes[i])
        return F.pmod(rolled, F.lit(BOUNDARY_EVERY)) == 0

    def chunk(text: Column, places: Column, paired: Column, begin: Column, end: Column) -> Column:
        return F.struct(*piece(text, places[begin], places[end - 1]), F.slice(paired, begin + 1, end - begin).alias("pairs"))

    def cut(text: Column, places: Column) -> Column:
        hashes = F.transform(places, lambda k: F.xxhash64(text[k - 1]))
        ends = _let(hashes, lambda h: F.filter(F.sequence(F.lit(1), F.size(places)), lambda i: (i == F.size(places)) | boundary(h, i)))
        return _let(ends, lambda e: _let(pairs(text, places), lambda paired: F.transform(
            e, lambda end, k: chunk(text, places, paired, F.when(k == 0, 0).otherwise(e[k - 1]), end))))

    def of_text(text: Column) -> Column:
        written = F.filter(F.sequence(F.lit(1), F.size(text)), lambda k: text[k - 1].rlike(r"(?U)\S"))
        return _let(written, lambda places: F.when(F.size(places) > 1, cut(text, places)))

    return _let(lines, of_text)


def _is_later() -> Column:
    """Whether the piece at ``at`` comes after its first copy and shares no line with it."""
    overlaps = F.col("at.id").eqNullSafe(F.col("kept.id")) & (F.col("at.key") == F.col("kept.key")) & (F.col("at.first") <= F.col("kept.last"))
    return F.coalesce((F.col("at") > F.col("kept")) & ~overlaps, F.lit(False))


def _split(documents: DataFrame) -> DataFrame:
    """Each row as ``row``, its key and its lines; a null id or text has a key too."""
    return documents.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("key"), F.split("text", "\n").alias("lines"))


def _later_copies(documents: DataFrame, pieces: DataFrame, name: str) -> DataFrame:
    """``key, first, last`` of the pieces (``digest, at``) that are, byte for byte, copies of an earlier one.

    Pieces that share their digest are cut out of their texts again and grouped
    by their bytes.  The first copy is the first place by doc_id (nulls first)
    and position.
    """
    shared = stored(pieces.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), f"shared_{name}")
    wanted = pieces.join(shared.hint("merge"), "digest").groupBy("at.key").agg(F.collect_set(F.struct("at.first", "at.last")).alias("places"))
    texts = _split(documents).select("id", "key", "lines").join(stored(wanted, f"wanted_{name}").hint("merge"), "key")
    cut = texts.select("id", "key", "lines", F.explode("places").alias("place")).select(
        _joined(F.col("lines"), F.col("place.first"), F.col("place.last")).alias("piece"), F.struct("id", "key", "place.first", "place.last").alias("at"))
    compared = stored(cut, f"compared_{name}")
    first = compared.groupBy("piece").agg(F.min("at").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = compared.join(stored(first, f"first_{name}").hint("merge"), "piece").where(_is_later())
    return stored(later.select("at.key", "at.first", "at.last").distinct(), f"later_{name}")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines in runs of at least two with text that an earlier text, or an earlier part of the text, has byte for byte.

    Returns ``key, places`` per text, where ``key`` is the hash of its doc_id
    and text.  The first copy by doc_id (nulls first) and position is not
    listed, nor is a copy that shares a line with it.

    Hashes find possible copies and their bytes are compared.  Whole chunks are compared first.  Only chunks that no earlier text has, and
    the edges of the others, are then compared pair by pair, which finds runs
    that hold no whole chunk and the ends of those that do.
    """
    at = lambda piece: F.struct("id", "key", piece["first"].alias("first"), piece["last"].alias("last")).alias("at")
    chunks = _split(documents).where(F.col("lines").isNotNull()).select("id", "key", F.explode(_chunks(F.col("lines"))).alias("chunk"))
    chunks = stored(chunks.select("chunk.digest", at(F.col("chunk")), "chunk.pairs"), "line_chunks")
    gone = _later_copies(documents, chunks.where("at.first < at.last"), "chunks")
    left = F.filter("pairs", lambda pair: F.col("end").isNull() | (pair["last"] > F.col("end")))
    settled = chunks.select("at", "pairs", "at.key", "at.first").join(
        gone.select("key", "first", F.col("last").alias("end")).hint("merge"), ["key", "first"], "left")
    pairs = stored(settled.select("at", F.explode(left).alias("pair")).select("pair.digest", F.struct(
        "at.id", "at.key", "pair.first", "pair.last").alias("at")), "line_pairs")
    found = _later_copies(documents, pairs, "pairs").union(gone)
    return found.groupBy("key").agg(F.flatten(F.collect_set(F.sequence("first", "last"))).alias("places"))


def _without_repeats(documents: DataFrame) -> DataFrame:
    found = stored(repeated_lines(documents), "repeated_lines")
    joined = _split(documents).join(found.hint("merge"), "key", "left")
    left = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.col("places"))
    kept = _let(F.col("lines"), lambda lines: F.transform(left, lambda k: lines[k - 1]))
    return joined.select("row", "lines", F.when(F.col("places").isNotNull(), kept).otherwise(F.col("lines")).alias("kept"))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated runs of lines removed from ``text``.

    Rows that repeat an id and a text are copies of one document and keep the
    same lines.  A text whose lines all go becomes empty; a null text stays null.
    """
    return _without_repeats(documents).select(F.col("row").withField("text", F.array_join("kept", "\n")).alias("row")).select("row.*")


def chunk_report(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id, n_lines, n_removed`` and the remaining ``text``; a null text has no lines."""
    return _without_repeats(documents).select(
        "row.doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"))
