"""Chat formatting with perspective rotation.

A dialogue is rendered once for each participant: that speaker's turns become the assistant's, all others
are users who go by their names, and only the assistant's turns are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
START, END = "<|{}|>", "<|end|>"


def escape(said: Column) -> Column:
    """What was said, with a backslash more in whatever would read as the start of a marker.

    Taking one backslash from every ``<\\|``, ``<\\\\|`` and so on gives the words back.
    """
    return F.regexp_replace(said, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation, perspective and turn, with the rendered turn and its mask.

    Columns: the conversation, perspective (the speaker who is the assistant), the turn, role (assistant, user
    or system), name (of a user), rendered, and mask_start and mask_end: the characters of ``rendered`` to
    train on, with the end marker. They are equal where nothing is trained on. Rendered turns joined in the
    order of turns are the dialogue; so a conversation of any length is never gathered in one row.

    System turns keep their role and are no perspective. A null speaker is a user without a name and no
    perspective either; a null text is empty. Turns with the same number have no order among themselves.
    Texts and names can't forge a turn: markers in them are escaped (see ``escape``), and a name stays on its line.
    Repeated rows stay, and rows without a conversation make up one of their own. A conversation with no
    speaker but the system gives no rows.
    """
    said = turns.select(F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
                        F.col(speaker_column).alias("speaker"), escape(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))
    perspectives = (said.where(F.col("speaker") != SYSTEM)
                    .select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct())
    role = (F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("perspective"), "assistant")
            .otherwise("user"))
    name = F.when(F.col("role") == "user", F.col("speaker"))
    head = F.concat(F.format_string(START.format("%s"), "role"), F.coalesce(F.concat(F.lit(" "), escape(F.regexp_replace(name, r"\R", " "))), F.lit("")),
                    F.lit("\n"))
    trained = F.col("role") == "assistant"
    return (said.join(perspectives, F.col("conversation").eqNullSafe(F.col("of")))
            .withColumn("role", role).withColumn("name", name).withColumn("head", head)
            .withColumn("rendered", F.concat("head", "text", F.lit(END + "\n")))
            .select(F.col("conversation").alias(conversation_column), "perspective",
                    F.col("turn").alias(turn_column), "role", "name", "rendered",
                    F.when(trained, F.length("head")).otherwise(0).alias("mask_start"),
                    F.when(trained, F.length("rendered") - 1).otherwise(0).alias("mask_end")))
