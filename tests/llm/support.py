"""Test helpers for building small document DataFrames and loading the reference tokenizers."""

from __future__ import annotations

import random
import re
import string
from functools import cache
from itertools import combinations

import sentencepiece
import tiktoken

from tests.support.frames import create_df
from tickerfold.llm.byte_bpe import SPLIT_PATTERN
from tickerfold.llm.queries import BYTE_RANKS, PIECE_MODEL
from tickerfold.llm.vocabulary import read_ranks, resolve_vocabulary_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "12345 !!! 678",
    "it's  we'll\n\n  'tis\r\nDON'T  x  y　\n z\x1c\x85 ",
    "<s> </s> <unk> <0x0A> <|endoftext|> ▁ ▁▁a",
    "naïve İstanbul ΣΟΦΟΣ ﬁ ① 数据 😀👩‍👩‍👧 \x00�\U0010ffff",
    "a" * 1001 + " " * 333 + "-" * 517,
]


def documents(spark, *rows):
    """Create a document DataFrame from texts or dicts. ``doc_id`` defaults to the zero-based row index."""
    records = [
        {"doc_id": i} | (row if isinstance(row, dict) else {"text": row})
        for i, row in enumerate(rows)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, *records)


def collect_by_id(df, *exprs):
    """Collect the given columns into a dict keyed by ``doc_id``. Values are tuples if there are several columns."""
    table = df.selectExpr("doc_id", *exprs).toArrow()
    ids, *columns = (column.to_pylist() for column in table.columns)
    assert len(set(ids)) == len(ids)
    return dict(zip(ids, columns[0] if len(columns) == 1 else zip(*columns)))


def random_text(seed, n_words, alphabet=string.ascii_lowercase):
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def shingles(text, size):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def brute_force_components(texts, shingle_size):
    """Map each id to the lowest id in its connected component, using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(
        sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2
    ):
        if (
            sets[left]
            and 100 * len(sets[left]) >= 80 * len(sets[right])
            and labels[left] != labels[right]
        ):
            n_common = len(sets[left] & sets[right])
            if 100 * n_common >= 80 * (len(sets[left]) + len(sets[right]) - n_common):
                low, high = sorted((labels[left], labels[right]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return labels


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def byte_tokenizer(name=BYTE_RANKS):
    ranks = {
        token.encode("latin-1"): rank
        for token, rank in read_ranks(resolve_vocabulary_path(name)).items()
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def piece_tokenizer():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_MODEL))
    )
