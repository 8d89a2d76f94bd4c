"""Tests for the pretrained model adapter, with its third-party dependencies stubbed."""

import sys
from types import SimpleNamespace

import pytest

from tagscope.operators.inference import Prompt
from tagscope.operators.pretrained import (
    CHOICE_INSTRUCTION,
    OPEN_INSTRUCTION,
    load_pretrained,
)


def _fake_open_image(stream):
    if stream.read() != b"image":
        raise OSError("not an image")
    return SimpleNamespace(convert=lambda mode: mode)


def _echo_pipeline(text, **options):
    [message] = text
    image, question = message["content"]
    return [{"generated_text": f" {image['image']}|{question['text']}\n"}]


def test_valid_prompts_are_sent_to_model_with_image_and_lettered_options(monkeypatch):
    monkeypatch.setitem(
        sys.modules,
        "PIL",
        SimpleNamespace(Image=SimpleNamespace(open=_fake_open_image)),
    )
    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=lambda *args, **options: _echo_pipeline),
    )
    prompts = [
        Prompt(b"image", "Кто?", None),
        Prompt(b"image", "Что?", ["кот", None, "пёс"]),
        Prompt(b"noise", "Кто?", None),
        Prompt(None, "Кто?", None),
        Prompt(b"image", None, None),
        Prompt(b"image", "Что?", []),
    ]
    assert load_pretrained("any")(prompts) == [
        f"RGB|Кто?\n{OPEN_INSTRUCTION}",
        f"RGB|Что?\nA. кот\nC. пёс\n{CHOICE_INSTRUCTION}",
        *[None] * 4,
    ]


def test_import_error_lists_required_packages(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match="transformers, torch and pillow"):
        load_pretrained("any")
