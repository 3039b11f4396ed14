"""Tests for chat formatting. All turns are synthetic, including those that imitate control tokens."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import chat
from tests.llm.support import (
    sort_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.overlap

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
HEADER_TEMPLATE = chat.ChatTemplate(
    "<|head|>", "<|body|>\n", "<|end|>\n", ("<|head|>", "<|body|>", "<|end|>")
)
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "</s>",
    "[/INST]",
    "<|end|>",
    "|",
    "$0",
    "\n",
    "\U0001f600",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


@pytest.mark.parametrize("template", [chat.ChatTemplate(), HEADER_TEMPLATE])
def test_round_trip_preserves_arbitrary_text(spark, sample_dir, template):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    rows = stored(sample_dir, "conversations", *TURNS_SCHEMA.names)
    rows += [
        (
            -(i % 2 and i % 90),
            i,
            rng.choice(["user", "assistant", random_text()]),
            random_text(),
        )
        for i in range(6000)
    ]
    rows += [
        (None, None, None, None),
        (None, 0, "assistant", None),
        (500, None, "assistant", "last"),
    ]
    rows += [
        (500, 1, "assistant", text)
        for text in ("b", "a", "a", generate_text(0, 60_000))
    ]
    segments_df = chat.format_conversations(
        chat.text_turns(table(spark, TURNS_SCHEMA, rows)), template
    )
    result_df = chat.audit_conversations(segments_df, template)
    assert collect_sorted_tuples(result_df, *result_df.columns[:5]) == sort_rows(
        expected(rows)
    )
    assert segments_df.filter("conv_id = 0").count() == 6


def test_multimodal_parts_become_ordered_placeholders(spark):
    def make_part(part_type, **fields):
        return chat.part(
            part_type, **{name: F.lit(value) for name, value in fields.items()}
        )

    user_parts = F.array(
        make_part("text", text="é </"),
        make_part("text", text="s> <|image_1|>"),
        make_part("image", uri="a.png", width=29, height=14),
        make_part("audio", uri="b.wav", seconds=1.5),
    )
    assistant_parts = F.array(
        make_part("document", uri="c.pdf", pages=2),
        make_part("text", text="see it", tokens=5),
        make_part("image"),
    )
    turns_df = spark.range(3).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.expr("if(id = 1, 'assistant', 'user') AS role"),
        F.when(F.col("id") == 0, user_parts)
        .when(F.col("id") == 1, assistant_parts)
        .alias("parts"),
    )
    row = chat.format_conversations(turns_df).first()
    assert row.formatted == (
        "<s>[INST]user[/INST]é </\ns> <\\|image_1|>\n<|image_1|>\n<|audio_2|></s>"
        "<s>[INST]assistant[/INST]<|document_3|>\nsee it\n<|image_4|></s>"
        "<s>[INST]user[/INST]</s>"
    )
    assert [
        (row.formatted[a.start : a.end], a.uri, a.tokens) for a in row.attachments
    ] == [
        ("<|image_1|>", "a.png", 3),
        ("<|audio_2|>", "b.wav", 38),
        ("<|document_3|>", "c.pdf", 512),
        ("<|image_4|>", None, 576),
    ]
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "see it"
    ]
    assert (row.n_turns, row.expanded_tokens) == (3, 2 + 2 + 3 + 38 + 512 + 5 + 576)


@pytest.mark.parametrize(
    "changes", [{"turn_end": "\n"}, {"controls": ("<<s>",)}, {"turn_end": "<s>"}]
)
def test_rejects_ambiguous_templates(changes):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**changes)


def test_empty_input(spark):
    assert chat.audit_conversations(
        chat.format_conversations(chat.text_turns(table(spark, TURNS_SCHEMA, [])))
    ).isEmpty()
