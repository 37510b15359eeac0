"""A persisted n-gram model with interpolated modified Kneser-Ney smoothing.

With ``a`` the adjusted count of an n-gram and ``D`` the discount for that count,

    p(w | context) = (a - D(a) + backoff_mass(context) * p(w | shorter context)) / total(context)

where ``backoff_mass`` sums the discounts of all n-grams that extend the context (Chen and Goodman,
1998). Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown
token.

The model directory contains a ``vocabulary`` table (id and count of each token) and one table per
order. The highest order stores raw counts. Lower orders store continuation counts, followed by the
n-gram's context statistics: its total, and the number of continuations with counts of 1, 2 and 3+.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np

from aerowake.llm.hash_arrays import HashArrays
from aerowake.llm.task_files import create_file, open_file
from aerowake.llm.words import TokenizedTexts

# Out-of-vocabulary words have id 0, which is what a table lookup returns for a missing key.
START_ID, FIRST_WORD_ID = 1, 2
CONTEXT_COLUMNS = 4

_END_HASH = 0


@dataclass(frozen=True)
class NgramModel:
    """The table location and global parameters of an n-gram model.

    ``discounts[n - 1]`` holds the discounts of order ``n`` for counts of 1, 2 and 3+. ``root``
    holds the statistics of the empty context.
    """

    folder: str
    tokens: int
    vocabulary_size: int
    vocabulary_shards: int
    shards: int
    discounts: list[list[float]]
    root: list[int]

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def uniform_chance(self) -> float:
        return 1 / (self.vocabulary_size + 1)

    def vocabulary(self) -> HashArrays:
        return HashArrays(table_folder(self.folder, 0), self.vocabulary_shards, 2)

    def table(self, order: int) -> HashArrays:
        width = 1 if order == self.order else 1 + CONTEXT_COLUMNS
        return HashArrays(table_folder(self.folder, order), self.shards, width)

    def interpolate(
        self,
        order: int,
        lower_probs: np.ndarray,
        counts: np.ndarray,
        context_stats: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the probabilities at ``order`` by interpolating with the next lower order.

        Unseen contexts fall back to ``lower_probs``.
        """
        discounts = self.discounts[order - 1]
        context_stats = np.array([self.root]) if order == 1 else context_stats
        discounted_counts = counts - np.take([0, *discounts], counts, mode="clip")
        total, *continuations = context_stats.T
        backoff_mass = sum(
            discount * count
            for discount, count in zip(discounts, continuations, strict=True)
        )
        return np.divide(
            discounted_counts + backoff_mass * lower_probs,
            total,
            out=lower_probs.copy(),
            where=total > 0,
        )

    def save(self) -> None:
        """Write the metadata file, which marks the model as complete."""
        with create_file(f"{self.folder}/model.json") as stream:
            stream.write(json.dumps(asdict(self)).encode())

    @classmethod
    def load(cls, model_dir: str) -> "NgramModel":
        with open_file(f"{model_dir}/model.json") as stream:
            return cls(**json.loads(stream.read()) | {"folder": model_dir})


def table_folder(model_dir: str, order: int) -> str:
    """Return the table directory for ``order``, or the vocabulary directory for order 0."""
    return f"{model_dir}/order-{order}" if order else f"{model_dir}/vocabulary"


def tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and the token count of each text.

    A text's tokens are its lowercased words followed by an end token.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def pad_starts(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text.

    Return the padded array and the positions of the original ``ids`` within it.
    """
    padded = np.insert(
        ids, np.repeat(np.cumsum(lengths) - lengths, order - 1), START_ID
    )
    return padded, np.flatnonzero(padded != START_ID)
