import hashlib

from linkready.operators.encoded_linkage import link_codes
from linkready.plans.dataset import EXAMPLE_SALT
from linkready.sources.tables import create_small_table
from tests.support import generate_people, collect_sorted_rows, shuffled


def reference_bloom_bits(*names):
    bigrams = {f" {name} "[i : i + 2] for name in names for i in range(len(name) + 1)}
    digests = [
        hashlib.sha256(f"{EXAMPLE_SALT}|{bigram}".encode()).digest()
        for bigram in bigrams
    ]
    return {
        int.from_bytes(digest[i : i + 2]) % 1024
        for digest in digests
        for i in (0, 2, 4, 6)
    }


def test_skewed_birth_block_is_linked_without_shuffling_bands_or_pairs(spark):
    names = [given for given, *_ in generate_people(150, 6)] * 2
    records_df, registry_df = (
        create_small_table(
            spark,
            [
                (n, "b", sorted(reference_bloom_bits(name + typo, "quistberg")))
                for n, name in enumerate(names)
            ],
            f"{side}_id BIGINT, birth STRING, code ARRAY<SMALLINT>",
        )
        for side, typo in (("record", "a"), ("registry", ""))
    )
    with shuffled(spark) as metrics:
        links = collect_sorted_rows(link_codes(records_df, registry_df))
    assert {row[:2] for row in links} == {(n, n % 150) for n in range(300)}
    assert 0 < metrics["rows"] < 2 * 600
    assert (
        collect_sorted_rows(link_codes(records_df, registry_df, codes_per_tile=70))
        == links
    )
