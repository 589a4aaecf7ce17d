"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

One chain is trained on strings labelled as random and one on ordinary words and identifiers. A
string's score is its log-likelihood ratio under the two chains. Training is one grouped count,
and scoring is a lookup in a literal table, so neither needs Python on the executors.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.llm.text import bind, select_exact_columns, select_texts
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.partitions import get_task_count

# Characters used in keys and identifiers, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
KEY_CHARACTER = "[A-Za-z0-9+/_-]"

MAX_TRAINING_DOCS = 2_000
SAMPLES_PER_DOC = 24
# Number of synthetic keys and identifiers generated regardless of the corpus contents.
N_KEYS, N_IDENTIFIERS = 12_000, 2_400
# Common source code words, used to build the synthetic identifiers.
IDENTIFIER_WORDS = """
    abstract add address application array async buffer build cache callback change check child
    class client close column command component connection context controller copy count create
    current database delete display document download element enable error event exception export
    factory field file filter find first format function get graph group header height helper image
    index initialize input instance interface item job json key label layout length level library
    limit link list load local lock manual maximum message method module name network next node
    number object offset open option output package parameter parse path physical position private
    process project property provider public query queue range read remove resource response result
    return route schema search select server service session set size source start state status
    storage string style switch system table task template test text thread timeout type unique
    update validate value vector version view width worker write zone"""
# Interpolation weight of the character-class model. It prevents words with bigrams unseen in
# training from being scored as random.
BACKOFF = 0.25

_IDENTIFIER_STYLES = (
    "array_join(run, '')",
    "array_join(transform(run, word -> initcap(word)), '')",
    "lower(array_join(run, '_'))",
    "upper(array_join(run, '_'))",
    "lower(concat_ws('-', run, number))",
    "concat_ws('/', run[0], number, slice(run, 2, 2))",
    "lower(run[0]) || initcap(element_at(run, -1)) || right(number, 2)",
    "array_join(run, ' ')",
)
_KEY_ENCODINGS = (
    "digest",
    "upper(digest)",
    "base64(unhex(digest))",
    "translate(base64(unhex(digest)), '+/', '-_')",
    "upper(translate(base64(unhex(digest)), '+/', ''))",
    "lower(translate(base64(unhex(digest)), '+/', ''))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each transition between two characters of `ALPHABET`."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both chains on all rows of `samples`, which has `text` and the label `is_random`.

        Rows with a null in either column are ignored, as are bigrams outside the alphabet. Only one
        count per label and bigram is collected. Raises `ValueError` unless both labels have
        samples, because such a model would silently flag nothing or everything.
        """
        bigrams = F.regexp_extract_all("text", F.lit(f"(?=({KEY_CHARACTER}{{2}}))"), 1)
        counts = (
            select_exact_columns(samples, "text", "is_random")
            .dropna()
            .select(
                F.col("is_random").cast("boolean"), F.explode(bigrams).alias("step")
            )
            .groupBy("is_random", "step")
            .count()
            .collect()
        )
        if len({label for label, _, _ in counts}) < 2:
            raise ValueError("training needs both random and ordinary samples")
        random_probs, ordinary_probs = (
            _compute_transition_probabilities(
                {bigram: n for label, bigram, n in counts if label == is_random}
            )
            for is_random in (True, False)
        )
        return cls(
            tuple(
                round(math.log(p / q), 4) for p, q in zip(random_probs, ordinary_probs)
            )
        )

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per bigram of an `ALPHABET` string, or 0 if none."""

        def char_index(character: Column) -> Column:
            position = F.position(character, F.lit(ALPHABET))
            return F.when(position > 0, position - 1)

        def bigram_index(a: Column, b: Column) -> Column:
            return char_index(a) * len(ALPHABET) + char_index(b)

        def sum_log_ratios(table: Column) -> Column:
            indices = F.zip_with(
                F.split(text, ""), F.split(F.substr(text, F.lit(2)), ""), bigram_index
            )
            return F.aggregate(
                F.array_compact(indices), F.lit(0.0), lambda acc, i: acc + table[i]
            )

        ratios = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        n_bigrams = F.length(text) - 1
        return F.when(
            n_bigrams > 0, bind(ratios, sum_log_ratios) / n_bigrams
        ).otherwise(0.0)


def _compute_transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Return P(b | a) for all a and b in alphabet order, smoothed by a character-class chain."""
    char_class = {
        character: members for members in CHARACTER_CLASSES for character in members
    }
    char_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for (a, b), n in counts.items():
        char_counts[a] += n
        class_counts[char_class[a]] += n
        class_pair_counts[char_class[a], char_class[b]] += n

    def probability(a: str, b: str) -> float:
        class_total = class_counts[char_class[a]] + len(CHARACTER_CLASSES)
        backoff_prob = (
            (class_pair_counts[char_class[a], char_class[b]] + 1)
            / class_total
            / len(char_class[b])
        )
        bigram_prob = (counts.get(a + b, 0) + len(ALPHABET) * backoff_prob) / (
            char_counts[a] + len(ALPHABET)
        )
        return (1 - BACKOFF) * bigram_prob + BACKOFF * backoff_prob

    return [probability(a, b) for a in ALPHABET for b in ALPHABET]


def generate_training_samples(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Generate labelled training samples for an unlabelled corpus.

    Random samples are digests of numbers in common key encodings. Ordinary samples are three-word
    sequences formatted as identifiers, so the labels are correct by construction. Some sequences
    use built-in words, which suffice for a corpus in another script. To learn the corpus's
    languages, `SAMPLES_PER_DOC` more come from each of at most `max_docs` distinct texts, sampled
    by hash.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).selectExpr("xxhash64(text) AS draw", "text")
    stride = max(texts.count() // max_docs, 1)
    sampled = (
        texts.filter(f"pmod(draw, {stride}) = 0")
        .distinct()
        .orderBy("draw")
        .limit(max_docs)
    )
    built_in = spark.range(N_IDENTIFIERS // SAMPLES_PER_DOC).select(
        "id", F.lit(IDENTIFIER_WORDS)
    )
    identifiers = _generate_identifiers(
        sampled.union(built_in).repartition(get_task_count(spark), "draw")
    )
    digests = spark.range(N_KEYS).selectExpr(
        "int(id) AS n", "sha1(string(id)) AS digest"
    )
    random_keys = digests.selectExpr(
        f"{_round_robin_sql(_KEY_ENCODINGS)} AS text", "true AS is_random"
    )
    return random_keys.union(identifiers.selectExpr("text", "false"))


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    word_pattern = (
        rf"(?<!{KEY_CHARACTER})(?:[A-Z]?[a-z]{{1,24}}|[A-Z]{{2,15}})(?!{KEY_CHARACTER})"
    )
    tokenized = texts.select(
        "draw", F.regexp_extract_all("text", F.lit(word_pattern), 0).alias("words")
    )
    word_sequences = evaluate_once(tokenized, ["words"]).filter("size(words) > 0")
    word_sequences = word_sequences.selectExpr(
        f"""inline(transform(sequence(1, {SAMPLES_PER_DOC}), n -> struct(
            n,
            slice(words, int(pmod(xxhash64(draw, n), size(words))) + 1, 3) AS run,
            string(pmod(xxhash64(n, draw), 10000)) AS number)))"""
    )
    return word_sequences.selectExpr(f"{_round_robin_sql(_IDENTIFIER_STYLES)} AS text")


def _round_robin_sql(expressions: Sequence[str]) -> str:
    return f"elt(n % {len(expressions)} + 1, {', '.join(expressions)})"
