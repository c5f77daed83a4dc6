"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stratiform.llm.words import TokenizedTexts

_IDS = pa.list_(pa.uint32())

# Size limit of each worker's cache of encoded words.
_MEMORY_BYTES = 48 << 20

_STRINGS_PER_CALL = 1000

# Most words consist of letters up to the end of the Cyrillic block, followed by at most one of these punctuation marks.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_MARKS = ["", *".,;:!?"]

# Sample text used to validate that word-by-word encoding gives the same ids as encoding the whole text.
_PROBE = "It's  a\tTest,\nof 12 spaces . Größe: ÉTÉ; camelCase! ΟΔΟΣ? Конец."


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file readable by every executor, and the EOS token id that ends each document.

    Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word is
    then encoded only once per worker, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def get_word_bpe_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercase 49,408-token BPE vocabulary in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


class Encoder:
    """A loaded tokenizer with a cache of previously encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _IDS)}
        )
        if vocabulary.by_word:
            self._spellings = self._spell_letters()
            self._mark_ids = dict(zip(_MARKS, self._ids(_MARKS).to_pylist()))
            if (
                self._ids([_PROBE]).flatten()
                != self._ids_of_new(_PROBE.split()).flatten()
            ):
                raise ValueError(f"{vocabulary.path} cannot be applied word by word")

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype that can hold every token id."""
        return (
            "<u2"
            if max(self._vocabulary.end_id, *self._tokenizer.get_vocab().values())
            < 1 << 16
            else "<u4"
        )

    def _ids(self, strings: Sequence[str]) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)

    def _spell_letters(self) -> dict[int, str]:
        """Map letters to their normalized, pre-tokenized form, omitting those whose form depends on their position."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if pre_tokenizer is None or any(
            set(token) <= {*_LETTERS, *_MARKS} for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        normalized_forms = {
            letter: "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): form
            for letter, form in normalized_forms.items()
            if pre_tokenize(f"{letter}a{letter}") == [f"{form}a{form}"]
        }

    def _ids_of_new(self, words: Sequence[str]) -> pa.ListArray:
        """Encode uncached words. Simple words go directly to the model, which is 3x faster than the full pipeline."""
        letters = "".join(map(chr, self._spellings))
        match_simple_word = re.compile(
            f"([{letters}]+)([{''.join(_MARKS)}]?)" if letters else ""
        ).fullmatch
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if match := match_simple_word(word):
                return [
                    token.id for token in tokenize(match[1].translate(self._spellings))
                ] + self._mark_ids[match[2]]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        return pa.array(map(encode_word, words), _IDS, size=len(words))

    def _ids_of_distinct(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._known["word"], value_set=words)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices).cast(pa.string())
        new_ids = self._ids_of_new(new_words.to_pylist())
        if self._known.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._known = self._known.slice(0, self._known.num_rows // 2)
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([cached_indices, new_indices])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def encode(
        self, texts: pa.Array, words: TokenizedTexts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, each ending in EOS, and their offsets. Pass ``words`` to skip splitting."""
        if self._vocabulary.by_word:
            words = words or TokenizedTexts.of(texts)
            id_lists = self._ids_of_distinct(words.coded.dictionary).take(
                words.coded.indices
            )
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = self._ids(texts.to_pylist())
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.flatten().to_numpy(), offsets[1:], self._vocabulary.end_id
        )
        return ids, offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """Return this process's cached encoder, which is reused across tasks."""
    return Encoder(vocabulary)
