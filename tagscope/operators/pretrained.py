"""Predictors backed by pretrained vision-language models.

The executors need the optional packages ``transformers``, ``torch`` and ``pillow``, and access to
the model weights. No other module has these requirements.
"""

import io
from collections.abc import Sequence
from string import ascii_uppercase

from tagscope.operators.inference import Predictor, Prompt

# In Russian, the benchmarks' language: "Answer in one word." and "Answer only with the correct option's letter."
OPEN_INSTRUCTION = "Ответь одним словом."
CHOICE_INSTRUCTION = "Ответь только буквой верного варианта."


def format_prompt(prompt: Prompt) -> str:
    """Format the question, any lettered options, and an instruction that constrains the answer format for grading."""
    if prompt.choices is None:
        return f"{prompt.question}\n{OPEN_INSTRUCTION}"
    options = [
        f"{letter}. {option}"
        for letter, option in zip(ascii_uppercase, prompt.choices)
        if option is not None
    ]
    return "\n".join([prompt.question, *options, CHOICE_INSTRUCTION])


def load_pretrained(model_id: str, max_new_tokens: int = 16) -> Predictor:
    """Load a chat model by hub id or local path. It predicts None for items lacking a readable image or a question."""
    try:
        from PIL import Image
        from transformers import pipeline
    except ImportError as error:
        raise ImportError(
            "pretrained models need transformers, torch and pillow on the executors"
        ) from error
    pipe = pipeline("image-text-to-text", model=model_id, device_map="auto")

    def build_messages(prompt: Prompt) -> list[dict] | None:
        if not prompt.image or prompt.question is None or prompt.choices == []:
            return None
        try:
            image = Image.open(io.BytesIO(prompt.image)).convert("RGB")
        except OSError:
            return None
        content = [
            {"type": "image", "image": image},
            {"type": "text", "text": format_prompt(prompt)},
        ]
        return [{"role": "user", "content": content}]

    def generate_response(messages: list[dict]) -> str:
        [output] = pipe(
            text=messages,
            max_new_tokens=max_new_tokens,
            return_full_text=False,
            generate_kwargs={"do_sample": False},
        )
        return output["generated_text"].strip()

    def predict(prompts: Sequence[Prompt]) -> list[str | None]:
        return [
            messages and generate_response(messages)
            for messages in map(build_messages, prompts)
        ]

    return predict
