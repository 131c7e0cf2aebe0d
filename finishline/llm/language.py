"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts counts the character n-grams, of all lengths up to a limit, that
both have, scaled so that a text's kernel with itself is 1 (Ionescu, Popescu and Cahill, 2014). N-grams are hashed
into a fixed number of slots. One ridge regression per language, against all others, is solved in the span of some
landmark texts (the Nyström method); tasks sum its normal equations.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.arrays import iter_utf8_texts
from finishline.llm.examples import SampleLimits, get_consistent_labels
from finishline.llm.runs import staging

UNDETERMINED = "und"
_TEXTS_PER_BATCH = 32
_FITTING_TASKS = 8
# An odd multiplier with well-spread bits: about 2**32 divided by the golden ratio.
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Compares lower-cased texts by their n-grams of up to ``longest`` characters, hashed to ``slot_bits`` bits."""

    longest: int = 4
    slot_bits: int = 15

    def presence(self, texts: pa.Array) -> np.ndarray:
        """A row for each whole text that marks the slots of its n-grams."""
        present = np.zeros((len(texts), 1 << self.slot_bits), bool)
        for row, text in zip(present, iter_utf8_texts(texts)):
            padded = f" {text.decode(errors='replace').lower()} "
            characters = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
            grams = np.zeros(len(characters) + 1, np.uint32)
            for extra in range(self.longest):
                grams = (grams[:-1] + characters[extra:]) * _GOLDEN_RATIO
                row[(grams >> np.uint32(32 - self.slot_bits)).astype(np.intp)] = True
        return present

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The texts as unit vectors whose inner products are the kernel, a few at a time."""
        for first in range(0, len(texts), _TEXTS_PER_BATCH):
            yield _normalize_rows(self.presence(texts.slice(first, _TEXTS_PER_BATCH)))


def _normalize_rows(present: np.ndarray) -> np.ndarray:
    vectors = present.astype(np.float32)
    vectors /= np.sqrt([[np.count_nonzero(row)] for row in present], dtype=np.float32)
    return vectors


def _unpack_landmarks(packed: np.ndarray) -> np.ndarray:
    """Unit vectors from rows of packed presence bits, unpacked one at a time to need no second matrix."""
    vectors = np.empty((len(packed), 8 * packed.shape[1]), np.float32)
    for vector, bits in zip(vectors, packed):
        vector[:] = _normalize_rows(np.unpackbits(bits)[None])[0]
    return vectors


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` is the product of the landmarks and their coefficients, with a column for each of the ``languages``.

    Multiplying a text's vector by it gives the same as weighing its kernels with all the landmarks.
    """

    kernel: SpectrumKernel
    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score``: the best language, and its share of all positive responses.

        A text that is null or has no letter is ``und`` with score 0, as is every text if no language was learned.
        Ties go to the first language by code point.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            lettered = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            if self.languages and len(lettered):
                responses = np.vstack(
                    [block @ self.weights for block in self.kernel.blocks(texts)]
                )[lettered]
                support = np.maximum(responses.astype(float), 1e-9)
                names[lettered] = np.array(self.languages, object)[
                    responses.argmax(axis=1)
                ]
                scores[lettered] = support.max(axis=1) / support.sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"]
            )

        return identify_language(text.cast("string"))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """The rows, with all their columns, whose text is in a ``wanted`` language, by default any learned one."""
        found = self.predict(F.col("text"))
        accepted = found["lang_pred"].isin(
            list(self.languages if wanted is None else wanted)
        )
        return docs.filter(accepted & (found["score"] >= min_score))


def _pack_landmarks(
    kernel: SpectrumKernel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = map(bytes, np.packbits(kernel.presence(batch["text"]), axis=1))
        yield pa.record_batch(
            {"place": batch["place"], "slots": pa.array(slots, pa.binary())}
        )


def _compute_normal_equations(
    kernel: SpectrumKernel,
    packed: np.ndarray,
    languages: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """With K the kernels of a task's texts and the landmarks, and Y their languages as 0 and 1: K'K beside K'Y."""
    landmarks = _unpack_landmarks(packed)
    sums = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in filter(len, batches):
        kernels = np.vstack(
            [block @ landmarks.T for block in kernel.blocks(batch["text"])]
        ).astype(float)
        targets = pc.index_in(batch["label"], pa.array(languages)).to_numpy()[
            :, None
        ] == np.arange(len(languages))
        sums += kernels.T @ np.hstack([kernels, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def fit_language_model(
    docs: DataFrame,
    sample: SampleLimits = SampleLimits(),
    landmarks: int = 384,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Learn ``lang`` from ``text``, on as many of ``docs`` as ``sample`` allows; its first texts are the landmarks.

    Rows without an id, a language or a letter are not learned from, nor is an id with two languages; a repeated row
    counts once. Other columns are ignored. With nothing to learn from, the model knows no language.
    """
    with staging(docs.sparkSession) as stage:
        lettered = docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
        labels = get_consistent_labels(
            docs.select("doc_id", F.col("lang").cast("string").alias("label"))
        )
        examples = sample.draw(lettered, labels, stage)
        languages = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                kernel, [], np.zeros((1 << kernel.slot_bits, 0), np.float32)
            )
        first = examples.filter(F.col("place") < landmarks)
        chosen = sorted(
            first.mapInArrow(
                partial(_pack_landmarks, kernel), "place int, slots binary"
            ).collect()
        )
        packed = np.array([np.frombuffer(row.slots, np.uint8) for row in chosen])
        dealt = examples.repartitionById(
            _FITTING_TASKS, F.col("place") % _FITTING_TASKS
        ).sortWithinPartitions("place")
        per_task = dealt.mapInArrow(
            partial(_compute_normal_equations, kernel, packed, languages), "sums binary"
        ).collect()

    basis = _unpack_landmarks(packed)
    sums = sum(np.frombuffer(row.sums) for row in per_task).reshape(len(basis), -1)
    # The small diagonal keeps the system solvable when landmarks are copies of each other.
    penalty = ridge * (basis @ basis.T + 1e-3 * np.eye(len(basis)))
    coefficients = np.linalg.solve(
        sums[:, : len(basis)] + penalty, sums[:, len(basis) :]
    )
    return LanguageModel(kernel, languages, basis.T @ coefficients.astype(np.float32))
