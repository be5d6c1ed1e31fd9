"""Language identification by compression.

Each language has a dictionary of sample text.  A document is compressed with
every dictionary in turn, and the language whose dictionary leaves the fewest
bytes wins.  A narrow win is no decision, and the document is rejected.

A longer dictionary saves more bytes, so languages are compared at equal length.
One with little sample text doesn't shorten the others: it meets the best of them
in a match of its own, for which the other dictionary is cut to its length.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from quotelake.llm.tables import map_slices

SAMPLES = 96            # texts in a language's dictionary
SAMPLE_CHARS = 2_000    # characters taken from each of them
BLOCK = 8_192           # bytes compressed at a time, so that a long text can't become its own dictionary
MARGIN = 0.005          # least share of bytes saved over the runner-up
FAIR = 4                # a language with less than one part in FAIR of the longest sample is scarce
SCARCE_MARGIN = 0.05    # least share of bytes that a scarce language must save; short samples differ by chance
FORMAT = {"window_log": 18, "hash_log": 17, "chain_log": 17, "search_log": 3, "min_match": 3,
          "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False}
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary text per language from rows with ``text`` and ``lang``.

    Takes the ``SAMPLES`` distinct texts with the lowest hashes of each
    language, so at most ``SAMPLES * SAMPLE_CHARS`` characters of a language
    reach the driver, however large the table is.  Dictionaries are cut to one
    length, that of the shortest with at least one part in ``FAIR`` of the
    longest sample.  Scarcer languages keep shorter ones, cut to a power of two
    so that few lengths occur.  Rows without text or language teach nothing.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text",
                                                                             F.xxhash64("text").alias("mark"))
    chosen = labelled.select("lang", "mark", F.pmod("mark", F.lit(64)).alias("part")).distinct()
    for parts in (["lang", "part"], ["lang"]):  # a common language is first narrowed down in 64 places
        lowest = Window.partitionBy(*parts).orderBy("mark")
        chosen = chosen.withColumn("nth", F.row_number().over(lowest)).where(F.col("nth") <= SAMPLES).drop("nth")
    rows = (labelled.join(F.broadcast(chosen.drop("part")), ["lang", "mark"])
            .groupBy("lang", "mark").agg(F.first(F.substring("text", 1, SAMPLE_CHARS)).alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row["lang"], []).append(row["text"])
    joined = {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}
    longest = max(map(len, joined.values()), default=0)
    length = min((len(content) for content in joined.values() if FAIR * len(content) >= longest), default=0)
    return {lang: content[:length if FAIR * len(content) >= longest else 1 << len(content).bit_length() - 1]
            for lang, content in joined.items() if content}


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(**FORMAT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=content)


def identify(text: str | None, dictionaries: dict[str, bytes]) -> tuple[str, float]:
    """The best language of a whole text, and the share of bytes it saves over the runner-up.

    Dictionaries shorter than the longest belong to scarce languages.
    """
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode()
    blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]

    def size(words: bytes) -> int:
        return sum(len(_compressor(words).compress(block)) for block in blocks)

    longest = max(map(len, dictionaries.values()))
    sizes = sorted((size(words), lang) for lang, words in dictionaries.items() if len(words) == longest)
    best = sizes[0][1]
    scarce = {lang: words for lang, words in dictionaries.items() if len(words) < longest}
    rivals = {length: size(dictionaries[best][:length]) for length in set(map(len, scarce.values()))}
    ratio, lang = min(((size(words) / rivals[len(words)], lang) for lang, words in scarce.items()), default=(1.0, best))
    if 1 - ratio >= SCARCE_MARGIN:
        return lang, 1 - ratio
    return best, 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns all rows and columns of ``docs`` with ``lang_pred``, ``score`` and
    ``rejected``; input columns of these names are replaced.  ``lang_pred`` is
    the best language and ``score`` its margin from 0 to 1; ``rejected`` is true
    where the margin is below ``margin``.  A text that is null or has no letter
    is ``und``, with score 0, and rejected; so is every text when there is no
    dictionary.  Equal sizes go to the first language by name.
    """
    docs = docs.drop("lang_pred", "score", "rejected")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [identify(text, dictionaries) for text in batch.column("text").to_pylist()]
        made = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                pa.array([x[0] == UNKNOWN or x[1] < margin for x in found], pa.bool_())]
        return pa.record_batch([*batch.columns, *made], [*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    return map_slices(docs, work, schema)
