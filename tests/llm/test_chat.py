"""Round-trip tests for rendering and parsing conversations. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from tillcast.llm.chat import ChatTemplate, conversation_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digest(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_digests(formatted_df, template=ChatTemplate()):
    return {
        row.conv_id: row[1:5]
        for row in conversation_digests(formatted_df, template).collect()
    }


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="punctuation"):
        ChatTemplate(turn_start="USER:")
