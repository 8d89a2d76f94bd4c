"""Stub models for dry-running an evaluation without model weights or accelerators.

A stub derives its response from a checksum of the whole image and the question length. The response
is deterministic, and sensitive to an item reaching the model with the wrong image or corrupted text.
"""

from collections.abc import Sequence
from functools import partial

from tagscope.operators.inference import ModelLoader, Predictor, Prompt

# "Yes" and "no" in Russian, the language of the open-ended QA benchmark.
OPEN_QA_ANSWERS = ("да", "нет")


def load_stand_in(divisor: int = 1) -> Predictor:
    def predict_one(prompt: Prompt) -> str | None:
        if prompt.image is None or prompt.question is None or prompt.choices == []:
            return None
        checksum = sum(prompt.image) // divisor + len(prompt.question)
        if prompt.choices is None:
            return OPEN_QA_ANSWERS[checksum % 2]
        return chr(ord("A") + checksum % len(prompt.choices))

    def predict(prompts: Sequence[Prompt]) -> list[str | None]:
        return [predict_one(prompt) for prompt in prompts]

    return predict


STUB_MODEL_LOADERS: dict[str, ModelLoader] = {
    "model_a": partial(load_stand_in, 1),
    "model_b": partial(load_stand_in, 2),
}
