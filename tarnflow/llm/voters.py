"""Lexicon and regex labelling functions (voters) that each provide a weak toxicity signal."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, lit, log

from tarnflow.llm.arrays import changes, slice_batches, segment_sums
from tarnflow.llm.bag_minhash import Bags
from tarnflow.llm.words import HashSet, Words
from tarnflow.llm.workspace import Workspace

# Common abusive words by category. The last list covers German, French and Spanish.
WORD_LISTS = {
    "insults": """clown cretin dimwit dumb fool freak idiot idiotic idiots imbecile jerk loser losers moron morons
        scum scumbag stupid""",
    "contempt": "despicable disgusting filth garbage pathetic repulsive trash ugly useless vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn dickhead fuck fucker fucking piss shit wanker",
    "foreign_insults": """abschaum arschloch dummkopf trottel vollidiot abruti connard crétin ordure salaud cabrón
        estúpido gilipollas idiota imbécil""",
}
# Regular expressions for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such|just|nothing but) an? \w",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b[a-z][*#$%]{2,}[a-z]",
}
# A lexicon votes once for any match, and again for two or more that make up at least this fraction of the words.
DENSITY_THRESHOLD = 0.005
# Lexicons are mined from whole words (0) and from prefixes of these byte lengths, which also match inflected forms.
MINED_STEM_LENGTHS = (0, 4, 5, 6, 7)
MAX_MINED_TERMS = 50_000
# Minimum toxic document frequency, precision and log-likelihood ratio for a mined term. The last bounds the
# probability of a chance association by exp(-LEAST_EVIDENCE).
FEWEST_TEXTS = 3
LEAST_PRECISION = 0.7
LEAST_EVIDENCE = 8.0


@dataclass(frozen=True)
class Lexicon:
    """Hashes of whole words, or of their first ``stem`` bytes if ``stem`` is nonzero."""

    terms: HashSet
    stem: int = 0

    def hits(self, words: Words) -> np.ndarray:
        return segment_sums(
            self.terms.holds(_term_hashes(words, self.stem)), words.offsets
        )


@dataclass(frozen=True)
class Voters:
    lexicons: Mapping[str, Lexicon]
    patterns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        word_lists: Mapping[str, str] = WORD_LISTS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> "Voters":
        return cls(
            {
                name: Lexicon(HashSet.of_words(words.split()))
                for name, words in word_lists.items()
            },
            patterns,
        )

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        return [
            *(f"{name}_{kind}" for name in self.lexicons for kind in ("any", "dense")),
            *self.patterns,
        ]

    def vote(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        votes = []
        for hits in (lexicon.hits(words) for lexicon in self.lexicons.values()):
            votes += [hits > 0, hits >= np.maximum(2, DENSITY_THRESHOLD * words.counts)]
        votes += [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes)


def mine_lexicons(labelled_docs: DataFrame) -> dict[str, Lexicon]:
    """Build lexicons from up to ``MAX_MINED_TERMS`` terms most strongly associated with texts whose ``label`` is 1."""
    with Workspace(labelled_docs.sparkSession) as workspace:
        # Deduplicate by minimum shingle hash, which near-duplicates usually share. Counting every copy would make
        # all of their words look toxic.
        fingerprinted = labelled_docs.select(
            "label",
            "text",
            arrow_udf(_min_shingle_hashes, "long")("text").alias("family"),
        )
        texts = workspace.save(
            fingerprinted.groupBy("family", "label")
            .agg(F.min("text").alias("text"))
            .drop("family")
        )
        prior = texts.agg((count_if(col("label") == 1) + 1) / (count("*") + 2)).first()[
            0
        ]

        counts = texts.mapInArrow(
            _term_counts, "stem long, term long, toxic long, clean long"
        )
        counts = counts.groupBy("stem", "term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        toxic, clean = col("toxic"), col("clean")
        precision = toxic / (toxic + clean)
        log_likelihood_ratio = toxic * log(precision / prior) + coalesce(
            clean * log((1 - precision) / (1 - prior)), lit(0)
        )
        candidates = counts.where(
            (toxic >= FEWEST_TEXTS)
            & (precision >= LEAST_PRECISION)
            & (log_likelihood_ratio >= LEAST_EVIDENCE)
        )
        top_terms = (
            candidates.orderBy(log_likelihood_ratio.desc(), "stem", "term")
            .limit(MAX_MINED_TERMS)
            .toArrow()
        )
    stem_lengths = top_terms["stem"].to_numpy()
    terms = top_terms["term"].to_numpy().view(np.uint64)
    return {
        f"mined_{length or 'words'}": Lexicon(
            HashSet(terms[stem_lengths == length]), length
        )
        for length in MINED_STEM_LENGTHS
    }


def _term_hashes(words: Words, stem_length: int) -> np.ndarray:
    return words.stems(stem_length) if stem_length else words.hashes


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    min_hashes = [np.zeros(0, np.int64)]
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        bags = Bags.of(batch["text"], 5)
        first_shingles = np.append(bags.shingles.view(np.int64), 0)[bags.offsets[:-1]]
        min_hashes.append(np.where(np.diff(bags.offsets), first_shingles, 0))
    return pa.array(np.concatenate(min_hashes))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies per batch."""
    for batch in slice_batches(batches, size=2**22):
        words = Words.of(batch["text"])
        labels = batch["label"].to_numpy()
        for stem_length in MINED_STEM_LENGTHS:
            terms = pa.array(
                _term_hashes(words, stem_length).view(np.int64)
            ).dictionary_encode()
            pairs = np.sort(words.rows << 32 | terms.indices.to_numpy())
            pairs = pairs[changes(pairs)]
            num_terms = len(terms.dictionary)
            bin_indices = labels[pairs >> 32] * num_terms + (pairs & 2**32 - 1)
            clean, toxic = np.bincount(bin_indices, minlength=2 * num_terms).reshape(
                2, -1
            )
            columns = [np.full(num_terms, stem_length), terms.dictionary, toxic, clean]
            yield pa.record_batch(columns, ["stem", "term", "toxic", "clean"])
