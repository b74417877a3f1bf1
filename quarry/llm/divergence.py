"""How the word use of a corpus's sources differs, from term stripes folded inside the scan.

Every partition folds its documents into stripes: for each term of a language, the number of
documents that hold it and how often each source uses it. A worker passes its stripes on when
they reach ``HELD_ENTRIES`` entries and starts anew, so its memory is bounded. Stripes of one
term are merged by key, and each merged stripe directly adds its share to the divergences:
to the list of terms that a source prefers, and to the distance of every two sources.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.store import written
from quarry.llm.tokens import slices

#: Byte map that lower-cases A-Z, keeps a-z and all non-ASCII bytes, and blanks the rest.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
NOT_LETTER = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
PIECE_BYTES = 1_000_000
HELD_ENTRIES = 200_000
STRIPES = "lang string, term string, docs long, sources array<struct<source:string,n:long>>"
#: The stripe of this term lists every source of a language, also those without any term.
NO_TERM = ""
SCALE = 1_000_000_000
TILE_SOURCES, SLICE_TERMS = 128, 2_048


def terms_of(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; only one piece of it is split at a time."""
    found, start = Counter(), 0
    while start < len(text):
        cut = NOT_LETTER.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        found.update(text[start:end].translate(LETTERS).split())
        start = end
    return found


class Stripes:
    """The stripes of one partition: language, then term, to [documents, {source: occurrences}]."""

    def __init__(self):
        self.by_lang: dict[str, dict[bytes, list]] = {}
        self.entries = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        stripes = self.by_lang.setdefault(lang, {})
        counts = terms_of(text)
        counts[NO_TERM.encode()] = 0
        for term, n in counts.items():
            stripe = stripes.get(term)
            if stripe is None:
                stripe = stripes[term] = [0, {}]
            stripe[0] += 1
            if source in stripe[1]:
                stripe[1][source] += n
            else:
                stripe[1][source] = n
                self.entries += 1

    def emptied(self) -> pa.RecordBatch:
        """All stripes held, which are then forgotten."""
        rows = [(lang, term, docs, sources) for lang, stripes in self.by_lang.items()
                for term, (docs, sources) in stripes.items()]
        self.__init__()
        ends = np.cumsum([0] + [len(r[3]) for r in rows])
        entries = pa.StructArray.from_arrays(
            [pa.array([s for r in rows for s in r[3]], pa.string()), pa.array([n for r in rows for n in r[3].values()], pa.int64())],
            ["source", "n"],
        )
        columns = [
            pa.array([r[0] for r in rows], pa.string()),
            pa.array([r[1] for r in rows], pa.binary()).cast(pa.string()),
            pa.array([r[2] for r in rows], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs", "sources"])


def term_stripes(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, term, docs and sources of every term in at least ``least_docs`` documents of its language.

    The stripe of ``NO_TERM`` is always there. A stripe has one entry per source, never one per
    document, and the sums are taken before a stripe is put together.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in slices(batches):
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                stripes.add(lang, source, text.as_py())
                if stripes.entries >= HELD_ENTRIES:
                    yield stripes.emptied()
        yield stripes.emptied()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # A stripe's documents count once, with its first entry.
    entries = filled.mapInArrow(fold, STRIPES).select("lang", "term", "docs", F.posexplode("sources").alias("at", "entry"))
    entries = entries.select("lang", "term", F.when(F.col("at") == 0, F.col("docs")).otherwise(0).alias("docs"), "entry.*")
    by_source = entries.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return merged.where((F.col("docs") >= least_docs) | (F.col("term") == NO_TERM))


def share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """1 + floor(``SCALE`` (n + smoothing) / (total + smoothing * terms)), exact for any count."""
    wide = (n + smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + smoothing * terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", wide, whole) + 1


def distances(rows: pa.Table) -> pa.Table:
    """Every two sources' summed difference over one slice of terms.

    Rows without a term name the sources and their share of an unused term. A term that none of
    these sources uses differs by the gap of those shares; slice 0 adds that gap for all terms,
    and every slice takes it back for the terms that it compares.
    """
    named = rows.filter(pc.is_null(rows["term"])).sort_by("source")
    used = rows.filter(pc.is_valid(rows["term"]))
    unused = named["p"].to_numpy()
    gaps = np.abs(unused[:, None] - unused)
    total = gaps * (named["terms"][0].as_py() if named["slice"][0].as_py() == 0 else 0)
    if used.num_rows:
        codes = used["term"].combine_chunks().dictionary_encode()
        shares = np.tile(unused, (len(codes.dictionary), 1))
        at = pc.index_in(used["source"], named["source"].combine_chunks())
        shares[codes.indices.to_numpy(), at.to_numpy()] = used["p"].to_numpy()
        for i in range(len(unused)):
            total[i] += np.abs(shares - shares[:, i : i + 1]).sum(0)
        total -= gaps * len(shares)
    tile, low, high = named["tile"].to_numpy(), named["low"][0].as_py(), named["high"][0].as_py()
    place = np.arange(len(tile))
    wanted = (tile[:, None] == low) & (tile == high) & ((place[:, None] < place) | (low != high))
    a, b = np.nonzero(wanted)
    lang = pa.array([named["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": named["source"].take(a), "b": named["source"].take(b), "value": total[a, b]})


def source_distances(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, both ways round.

    Sources are dealt to tiles of about ``TILE_SOURCES`` and terms to slices of about
    ``SLICE_TERMS``, so that a task compares a bounded number of either.
    """
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int").alias("tile")
    sized = groups.withColumn("tiles", F.ceil(F.col("sources") / TILE_SOURCES)).withColumn(
        "slices", F.greatest(F.ceil(F.col("terms") / SLICE_TERMS), F.lit(1)))
    columns = ["lang", "source", tile, "tiles", "terms", "term", "slice", "p"]
    names = sized.withColumn("term", F.lit(None).cast("string")).withColumn("p", F.col("unused")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).select(*columns)
    uses = entries.join(sized.select("lang", "source", "tiles", "terms", "slices"), ["lang", "source"]).withColumn(
        "slice", F.pmod(F.xxhash64("term"), F.col("slices"))).select(*columns)
    rows = names.unionByName(uses).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles").cast("int") - 1)))
    rows = rows.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    parts = rows.groupBy("lang", "slice", "low", "high").applyInArrow(distances, "lang string, a string, b string, value long")
    pairs = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    way = lambda source, item: F.struct(F.col(source).alias("source"), F.col(item).alias("item"))
    return pairs.select("lang", F.inline(F.array(way("a", "b"), way("b", "a"))), "value")


def source_divergences(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, most_terms: int = 50) -> DataFrame:
    """What sets each source of each language apart: lang, source, part, item, value and rank.

    ``docs`` has lang, source and text. A term is a run of ASCII letters (lower-cased) and
    non-ASCII characters; terms in fewer than ``least_docs`` documents of a language do not count
    there. A term's share of a source or a language is smoothed and a whole number of billionths.
    Part ``pair`` has a row for each other source of the language, with the summed difference of
    all terms' shares. Part ``term`` has the ``most_terms`` terms that the source uses most beyond
    their share of the language. Ranks start at 1, larger values first, ties by item in UTF-8 order.

    Nulls count as empty strings, empty texts as texts without terms, repeated rows as often as they
    occur. A language with one source has no rows; neither has an empty table. Other columns are
    not read.
    """
    stripes = written(term_stripes(docs, least_docs), "stripes")
    entries = stripes.select("lang", "term", F.inline("sources"))
    in_lang = F.aggregate("sources", F.lit(0).cast("long"), lambda total, s: total + s["n"])
    langs = stripes.groupBy("lang").agg(
        F.sum(in_lang).alias("lang_total"), F.count_if(F.col("term") != NO_TERM).alias("terms"),
        F.max(F.when(F.col("term") == NO_TERM, F.size("sources"))).alias("sources"))
    groups = entries.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    unused = share(F.lit(0).cast("long"), F.col("total"), F.col("terms"), smoothing)
    groups = written(groups.withColumn("unused", unused), "groups")

    used = stripes.where(F.col("term") != NO_TERM).select("lang", "term", in_lang.alias("lang_n"), F.inline("sources"))
    used = used.where("n > 0").join(groups.select("lang", "source", "total", "lang_total", "terms"), ["lang", "source"])
    used = used.select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms"), smoothing).alias("p"),
                       share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing).alias("q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    preferred = used.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = source_distances(used.select("lang", "source", "term", "p"), groups)
    return ranked("pair", pairs).unionByName(ranked("term", preferred).where(F.col("rank") <= most_terms))
