"""Chat transcripts for training from logged conversations.

Chat systems often log the whole history again with every turn, which leaves one snapshot for each turn.
A rolling hash over the turns identifies every beginning of a conversation. A conversation that equals the
beginning of a longer one drops out by an anti-join, and only the maximal ones are rendered. Up to there only
the hashes of the turns are shuffled, not their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A turn without ``conv_id`` is told from others by its hash.
CONVERSATION = ["conv_id", "alone"]
ORDER = ["turn", "role", "a", "b"]


def _hashed(turns: DataFrame) -> DataFrame:
    """The turns with two hashes of role and text, ``a`` and ``b``, and the hash ``alone``."""
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return (turns.select("conv_id", "turn", "role", "text", F.xxhash64(*said).alias("a"),
                         F.xxhash64(F.lit(1), *said).alias("b"))
            .withColumn("alone", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "a")).otherwise(0)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that are not the beginning of another one.

    Of equal conversations the one with the smallest ``conv_id`` stays. Exact repetitions of a row count
    once. Turns are ordered by ``turn``, then ``role``, nulls first, then by a hash of the text; a null differs
    from an empty string. Each turn without ``conv_id`` is a conversation of its own.
    """
    hashed = _hashed(turns)
    order = Window.partitionBy(*CONVERSATION).orderBy(*ORDER)
    # Each turn is hashed with its position; a beginning is the exclusive or of its turns.
    placed = (hashed.select(*CONVERSATION, *ORDER).distinct()
              .withColumn("last", F.row_number().over(order)))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rolling = placed.select(
        *CONVERSATION, "last", F.bit_xor(F.xxhash64("last", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("last", "b")).over(so_far).alias("b"),
        F.lead(F.lit(True)).over(order).isNull().alias("whole"))
    beginnings = rolling.filter("not whole").select("last", "a", "b").distinct()
    maximal = (rolling.filter("whole").groupBy("last", "a", "b")
               .agg(F.min(F.struct(F.col("conv_id").isNull().alias("none"), *CONVERSATION)).alias("first"))
               .join(beginnings, ["last", "a", "b"], "left_anti").select("first.conv_id", "first.alone"))
    return hashed.alias("t").join(
        maximal.alias("m"), F.expr("t.conv_id <=> m.conv_id AND t.alone = m.alone"), "left_semi")


def format_chats(turns: DataFrame, turn_format: str = "<|im_start|>%s\n%s<|im_end|>\n") -> DataFrame:
    """Render each maximal conversation: ``conv_id``, ``n_turns`` and ``text``.

    ``turn_format`` takes the role and the text of a turn; a null role or text is rendered empty. An empty
    table gives an empty result.
    """
    rendered = F.format_string(turn_format, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    said = F.sort_array(F.collect_set(F.struct(*ORDER, rendered.alias("rendered"))))
    return (maximal_conversations(turns).groupBy(*CONVERSATION).agg(said.alias("said"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.array_join(F.col("said.rendered"), "").alias("text")))
