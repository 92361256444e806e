"""Batch encoding with a ``tokenizers`` tokenizer, several times faster than encoding each text."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from runledger.llm.batches import WordTokenCache, EncodedWords, gather_token_ids
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

Encoder = Callable[[pa.Array], pa.ListArray]
_LATIN, _PUNCTUATION = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?#$%&*"
_PROBE_TEXT = " A of  the\tÉTÉ.\n\nIn,\x0bc\x0c1\r2 " + " ".join(
    f"Word{mark}" for mark in _PUNCTUATION
)


def make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return the fastest text encoder that reproduces the tokenizer's ids on a probe input.

    If the tokenizer splits on whitespace and discards it, token ids are cached per distinct word.
    If it is also case-insensitive and splits off punctuation, they are cached per distinct stem
    (the lower-case word without trailing punctuation).
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_texts = partial(_tokenise_texts, tokenizer)
    encode_stems = _make_word_encoder(
        WordTokenCache(partial(_tokenise_stems, tokenizer))
    )
    candidates = (
        _make_word_encoder(lambda words: encode_stems(_normalise_words(words))),
        _make_word_encoder(WordTokenCache(encode_texts)),
        encode_texts,
    )
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([_PROBE_TEXT, *added_tokens])
    return next(encode for encode in candidates if encode(probe) == encode_texts(probe))


def _make_word_encoder(tokenise: Encoder) -> Encoder:
    def encode(column: pa.Array) -> pa.ListArray:
        encoded = EncodedWords(column)
        return gather_token_ids(
            tokenise(encoded.vocabulary), encoded.codes, encoded.offsets
        )

    return encode


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lower-case plain Latin words and split off their trailing punctuation; leave others as is."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words), f"[{_PUNCTUATION}]+$", r" \0"
    )
    is_plain = pc.match_substring_regex(words, f"^[{_LATIN}]+[{_PUNCTUATION}]*$")
    return pc.if_else(is_plain, normalised, words)


def _tokenise_stems(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Tokenise words, passing stems directly to the byte-level model.

    Stems need no normalisation or pre-tokenisation. Other words go through the full tokenizer.
    """
    model_tokenise = tokenizer.model.tokenize
    to_byte_level = normalizers.ByteLevel().normalize_str
    stem_mask = pc.match_substring_regex(words, f"^[{_LATIN}]+$").to_pylist()
    token_ids = [
        (
            [
                token.id
                for token in model_tokenise(
                    word if word.isascii() else to_byte_level(word)
                )
            ]
            if is_stem
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word, is_stem in zip(words.to_pylist(), stem_mask)
    ]
    return pa.array(token_ids, pa.list_(pa.int32()))


def _tokenise_texts(tokenizer: Tokenizer, column: pa.Array) -> pa.ListArray:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return pa.array(
        [encode(text).ids for text in column.to_pylist()], pa.list_(pa.int32())
    )
