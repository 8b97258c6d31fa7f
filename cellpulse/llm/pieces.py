"""SentencePiece encoding and decoding of DataFrames. Both are projections and need no shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, make_valid_utf8

from cellpulse.llm import arrays
from cellpulse.llm.frames import share
from cellpulse.llm.piece_model import PieceModel
from cellpulse.llm.piece_search import PieceEncoder

_TEXT_BYTES_PER_BATCH = 1 << 20


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    verify: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns to `docs`, without truncation or BOS/EOS tokens.

    With `verify`, also add `round_trip`, which is true if decoding the ids reproduces the text.
    This holds unless normalization changes the text (all models replace U+2581) or the model lacks
    byte fallback for an unknown character.

    Null text gives null in all these columns, and empty text gives no ids. Invalid UTF-8 is
    replaced with U+FFFD. Ties between paths go to the one that ends in the longer piece. Each row
    is encoded independently, including duplicates. Existing columns with these names are
    overwritten and all others are preserved. Empty input gives an empty result.
    """
    get_encoder = share(docs.sparkSession, PieceEncoder(model))

    @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for batch in batches:
            for chunk in arrays.text_chunks(batch, _TEXT_BYTES_PER_BATCH):
                ids = encoder.encode(batch[chunk])
                decoded = (
                    encoder.model.decode(ids)
                    if verify
                    else pa.nulls(len(ids), batch.type)
                )
                round_trip = pc.equal(decoded, batch[chunk])
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    result = encode_batches(make_valid_utf8(docs[text_column]))
    columns = {"token_ids": result.ids, "n_tokens": array_size(result.ids).cast("long")}
    return docs.withColumns(
        columns | ({"round_trip": result.round_trip} if verify else {})
    )


def decode(
    docs: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text"
) -> DataFrame:
    """Return `docs` with `text_column` set to the text decoded from each row's token ids.

    A null array decodes to null, and an empty array to an empty string. Control ids are skipped,
    and null or out-of-vocabulary ids decode as the unknown piece. All other columns are preserved.
    """
    get_model = share(docs.sparkSession, model)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = get_model()
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk in arrays.chunks(lengths, _TEXT_BYTES_PER_BATCH // 4):
                yield worker_model.decode(batch[chunk])

    return docs.withColumn(text_column, decode_batches(docs[ids_column]))
