"""Load a byte-level BPE vocabulary from a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from pairscope.llm.bpe.merging import Merges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return os.path.join(directory, file_name)


def byte_alphabet() -> str:
    """Return the character for each byte: printable Latin-1 as is, others from U+0100 upward."""
    extra = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(extra) for c in map(chr, range(256))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, with the rest of its config in ``settings``."""

    ids: dict[str, int]
    merges: Merges
    special_ids: dict[str, int]
    word_end: str
    settings: dict

    @property
    def special_pattern(self) -> re.Pattern[str]:
        """A regex that matches any special token, preferring the longest."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the driver, raising ``ValueError`` for unsupported options."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings.pop("model")
    added_tokens = settings.get("added_tokens", [])
    ids = model["vocab"]
    word_end = model.get("end_of_word_suffix") or ""
    symbols = [
        character + suffix for character in byte_alphabet() for suffix in ("", word_end)
    ]
    if model["type"] != "BPE" or any(symbol not in ids for symbol in symbols):
        raise ValueError(f"{path} holds no byte-level BPE model")
    options = [
        o
        for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(o)
    ]
    options += [
        o
        for o in ("single_word", "lstrip", "rstrip")
        if any(t[o] for t in added_tokens)
    ]
    if settings.get("normalizer") and any(
        token["normalized"] for token in added_tokens
    ):
        options.append("normalized added tokens")
    if options:
        raise ValueError(
            f"{path} needs options that are not supported: {', '.join(options)}"
        )

    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
    return Vocabulary(
        ids, merges, {t["content"]: t["id"] for t in added_tokens}, word_end, settings
    )
