"""Document fingerprints that tell which paragraphs changed.

A fingerprint is an invertible Bloom lookup sketch of a document's paragraphs.  Every paragraph
has a 64-bit digest, which is combined by exclusive or into one cell of each of three rows.  The
exclusive or of two fingerprints cancels what the documents share.  What is left is peeled: a cell
that holds a single digest gives it away, taking it out of its other cells uncovers more.  When
peeling gets stuck the sketch was too small for the difference, and a larger one is tried.  Long
documents have sketches of several parts, each for its share of the digests.

A paragraph here is a line, or a piece of one: lines of more than ``PARAGRAPH`` characters are cut
at the next white space, so that short texts and texts without line breaks can be compared too.
Where no white space follows within ``RUN`` characters, they are cut there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH = 60
RUN = 20
ROWS, CELL_BITS = 3, 3
CELLS = 1 << CELL_BITS         # 24 cells in three rows hold differences of about 16 digests
CHECK = 0xFFFFFF               # low bits of a digest that are computed from its other bits
CELL_SHIFT, PART_SHIFT = 24, 36
PER_PART = 8                   # digests for each part of a sketch
MAX_DOUBLINGS = 24


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _checked(high: Column) -> Column:
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(_long(CHECK)))


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; blank lines have none."""
    pieces = F.regexp_extract_all(text, F.lit(rf"([^\n]{{1,{PARAGRAPH}}}\S{{0,{RUN}}})"), F.lit(1))
    return F.array_distinct(F.transform(
        pieces, lambda p: _let(F.xxhash64(p).bitwiseAND(_long(~CHECK)), _checked)))


def _part(digest: Column, parts: Column) -> Column:
    return F.shiftrightunsigned(digest, PART_SHIFT).bitwiseAND(parts - 1)


def part_count(paragraphs: Column) -> Column:
    """Parts of the sketch for a document of so many paragraphs, a power of two."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(paragraphs, F.lit(PER_PART)) / PER_PART))).cast("long")


def _split(digests: Column, parts: Column) -> Column:
    """The digests of each part, as an array of arrays.

    They are split into groups of neighbouring parts first, because every filter reads all that it
    is given and long documents have hundreds of parts.
    """
    def in_group(group: Column, near: Column) -> Column:
        return F.transform(F.sequence(_long(0), near - 1), lambda n: F.filter(group, lambda d: _part(d, near) == n))

    def in_groups(near: Column) -> Column:
        return F.flatten(F.transform(F.sequence(_long(0), parts - 1, near), lambda first: _let(
            F.filter(digests, lambda d: _part(d, parts).bitwiseAND(-near) == first), lambda g: in_group(g, near))))

    return _let(F.pow(F.lit(2), F.floor(F.log2(parts) / 2)).cast("long"), in_groups)


def _places(digest: Column, attempt: Column | None) -> Column:
    """A number with one bit for each of the digest's cells, which every attempt chooses anew."""
    source = digest if attempt is None else F.xxhash64(digest, attempt)
    return reduce(Column.bitwiseOR, [F.call_function(
        "shiftleft", _long(1 << (r << CELL_BITS)), F.shiftrightunsigned(source, CELL_SHIFT + CELL_BITS * r)
        .bitwiseAND(_long(CELLS - 1)).cast("int")) for r in range(ROWS)])


def _combined(cells: Column, digests: Column, attempt: Column | None) -> Column:
    """``cells`` after exclusive or with each of the ``digests`` in its cells."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("digest"), _places(d, attempt).alias("places")))
    return _let(placed, lambda own: F.transform(cells, lambda value, cell: F.aggregate(
        own, value, lambda a, d: F.when(F.getbit(d["places"], cell) == 1, a.bitwiseXOR(d["digest"])).otherwise(a))))


def sketch(digests: Column, attempt: Column | None = None) -> Column:
    """The cells of one part, row after row, as an array of longs."""
    return _combined(F.array(*[_long(0)] * (ROWS * CELLS)), digests, attempt)


def peel(cells: Column, attempt: Column | None = None) -> Column:
    """The digests that a difference of two sketches holds; null when peeling gets stuck."""
    def single(value: Column, cell: Column) -> Column:
        return ((value != 0) & (_checked(value.bitwiseAND(_long(~CHECK))) == value)
                & (F.getbit(_places(value, attempt), cell) == 1))

    def step(state: Column, _: Column) -> Column:
        advanced = _let(F.array_distinct(F.filter(state["cells"], single)), lambda new: F.when(F.size(new) > 0, F.struct(
            _combined(state["cells"], new, attempt).alias("cells"), F.concat(state["found"], new).alias("found"),
            F.lit(True).alias("open"))).otherwise(F.struct(
                state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("open"))))
        return F.when(state["open"], advanced).otherwise(state)

    def steps(state: Column, _: Column) -> Column:
        """Some steps at once, so that a sketch that is soon peeled does not go through all of them."""
        return F.when(state["open"], F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), state, step)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"),
                     F.lit(True).alias("open"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROWS)), start, steps,
                       lambda s: F.when(~F.exists(s["cells"], lambda v: v != 0), s["found"]))


def parts_of(digests: Column, parts: Column) -> Column:
    """The parts of a document's sketch: an array of ``digests`` and their ``cells``."""
    return F.transform(_split(digests, parts), lambda d: F.struct(d.alias("digests"), sketch(d).alias("cells")))


def sketched(text: Column) -> Column:
    """A text's distinct paragraph digests and its sketch: ``digests, parts``."""
    return _let(paragraph_digests(text), lambda d: F.struct(
        d.alias("digests"), _let(part_count(F.size(d)), lambda p: parts_of(d, p)).alias("parts")))


def differing_digests(a: Column, b: Column) -> Column:
    """The digests that only one of two sketched texts holds.

    Every part of the sketches is subtracted and peeled by itself.  Where that gets stuck, the
    part is sketched again in 2, 4, 8 ... pieces and with other cells, as two digests that share all
    their cells never come apart.  A text that has fewer parts than the other is
    sketched again in as many.
    """
    def subtract(a: Column, b: Column, attempt: Column | None = None) -> Column:
        return peel(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), attempt)

    def in_pieces(a: Column, b: Column, parts: Column, pieces: Column) -> Column:
        def piece(digests: Column, number: Column) -> Column:
            return sketch(F.filter(digests, lambda d: F.floor(_part(d, parts * pieces) / parts) == number), pieces)

        return F.aggregate(
            F.sequence(_long(0), pieces - 1), F.array().cast("array<bigint>"),
            lambda found, n: F.when(found.isNotNull(), F.concat(found, subtract(piece(a, n), piece(b, n), pieces))))

    def in_part(a: Column, b: Column, parts: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_DOUBLINGS)), subtract(a["cells"], b["cells"]),
            lambda found, i: F.when(found.isNotNull(), found).otherwise(
                in_pieces(a["digests"], b["digests"], parts, F.pow(F.lit(2), i).cast("long"))))

    def in_as_many(side: Column, parts: Column) -> Column:
        return F.when(F.size(side["parts"]) == parts, side["parts"]).otherwise(parts_of(side["digests"], parts))

    parts = F.greatest(F.size(a["parts"]), F.size(b["parts"])).cast("long")
    return _let(parts, lambda p: F.flatten(F.zip_with(in_as_many(a, p), in_as_many(b, p), lambda x, y: in_part(x, y, p))))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sketched texts' paragraphs, 0 to 1; two texts without any are alike."""
    both = F.size(a["digests"]) + F.size(b["digests"])
    return _let(F.size(differing_digests(a, b)), lambda differing: F.when(both == 0, F.lit(1.0))
                .otherwise((both - differing) / (both + differing)))


def fingerprint(text: Column) -> Column:
    """A sketched text's fingerprint: the number of paragraphs, then every cell in hexadecimal."""
    cells = F.flatten(F.transform(text["parts"], lambda p: p["cells"]))
    return F.concat_ws("-", F.size(text["digests"]).cast("string"),
                       F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0")), ""))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``versions`` has ``doc_id, text, edited`` and ``next_text``, another document to compare
    with; nulls count as empty texts.  Equal texts have equal fingerprints.  Repeated rows are
    fingerprinted one by one; other columns are ignored.
    """
    texts = versions.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c)
                                        for c in ("text", "edited", "next_text")])
    sketches = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.inline(F.array(F.struct(
            sketched(F.col("text")).alias("own"), sketched(F.col("edited")).alias("edit"),
            sketched(F.col("next_text")).alias("next")))))
    return sketches.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
