"""Parse formatted conversations to verify that their turns and loss masks are intact."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from sheetmill.llm.chat_template import ChatTemplate
from sheetmill.llm.tasks import slice_batches

_DIGEST_BATCH_SIZE = 4096


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute counts and SHA-256 digests of the formatted content for each ``conv_id``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. SHA-256 is sequential, so a conversation's parts
    are streamed through a single task, which holds only one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return sorted_df.withColumn("turns", template.parse("text")).mapInArrow(
        partial(_digest_batches, template=template),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in slice_batches(batches) for part in batch.to_pylist())
    rows = (
        (conv_id, _digest_conversation(group, template))
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for row_batch in batched(rows, _DIGEST_BATCH_SIZE):
        conv_ids, digests = zip(*row_batch)
        yield pa.RecordBatch.from_pylist(digests).add_column(
            0, "conv_id", pa.array(conv_ids, "int64")
        )


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_text = template.masked_text(part["text"], part["loss_spans"])
        loss_hash.update(loss_text.encode())
        n_turns += len(part["turns"])
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
