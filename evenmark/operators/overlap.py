"""Which programmes compete for the same people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.joins import anti_join, semi_join, null_safe_join
from evenmark.operators.ranking import top_n_per_group
from evenmark.operators.reshape import union_by_name
from evenmark.operators.summaries import count_by
from evenmark.workspace import checkpoint_to_shared_dir

# Someone who applies to more programmes than this in a year is never expanded into pairs of programmes.
MAX_PAIRED_CHOICES = 32

PERSON_KEY = ("cycle_year", "cas_id")
PROGRAMME_KEY = ("cycle_year", "program_id")
RIVAL_KEY = ("cycle_year", "rival_id")
PAIR_KEY = (*PROGRAMME_KEY, "rival_id")


def find_similar_programmes(
    applied: DataFrame, listed: int, max_choices: int = MAX_PAIRED_CHOICES
) -> DataFrame:
    """The ``listed`` programmes most alike to each one, by the Jaccard index of their applicants.

    ``applied`` needs ``cycle_year``, ``program_id`` and ``cas_id``. The result is exact, also where
    some people apply almost everywhere.
    """
    applied = checkpoint_to_shared_dir(
        applied.select(*PROGRAMME_KEY, "cas_id").distinct()
    )
    sizes = count_by(applied, PROGRAMME_KEY, "applicants")
    busy = (
        count_by(applied, PERSON_KEY, "choices")
        .filter(f"choices > {max_choices:d}")
        .drop("choices")
    )
    if busy.isEmpty():
        pairs = _count_shared_applicants(applied)
    else:
        pairs = _count_shared_applicants(anti_join(applied, busy))
        pairs = _add_high_degree_applicants(
            pairs, checkpoint_to_shared_dir(semi_join(applied, busy)), sizes, listed
        )

    rival_sizes = sizes.toDF(*RIVAL_KEY, "rival_applicants")
    scored = null_safe_join(
        null_safe_join(pairs, rival_sizes, RIVAL_KEY), sizes, PROGRAMME_KEY
    ).selectExpr(
        *PAIR_KEY,
        "shared",
        "shared / (applicants + rival_applicants - shared) AS jaccard",
    )
    closest = top_n_per_group(
        scored, PROGRAMME_KEY, [F.desc("jaccard"), "rival_id"], listed, "rival_rank"
    )
    return closest.selectExpr(*PAIR_KEY, "rival_rank", "shared", "jaccard")


def _count_shared_applicants(applied: DataFrame) -> DataFrame:
    choices = applied.groupBy(*PERSON_KEY).agg(
        F.expr("collect_list(program_id) AS choices")
    )
    pairs = choices.selectExpr(
        "cycle_year", "choices", "explode(choices) AS program_id"
    ).selectExpr(
        *PROGRAMME_KEY, "explode(array_remove(choices, program_id)) AS rival_id"
    )
    return count_by(pairs, PAIR_KEY, "shared")


def _add_high_degree_applicants(
    pairs: DataFrame, busy: DataFrame, sizes: DataFrame, listed: int
) -> DataFrame:
    """Count in the people with very many choices, without listing every pair that they connect.

    Programmes with the same set of such people form a family, and all members of a family share equally
    many of them with any other programme. Where nothing else is shared, the smaller member is the closer
    rival. So beyond the pairs that are known already, only a family's few smallest members can make a list.
    """
    fingerprint = "struct(count(*), bit_xor(xxhash64(cas_id)), bit_xor(xxhash64(string(cas_id)))) AS family"
    families = checkpoint_to_shared_dir(
        busy.groupBy(*PROGRAMME_KEY)
        .agg(F.expr(fingerprint))
        .join(sizes, list(PROGRAMME_KEY))
    )
    family = ["cycle_year", "family"]
    smallest = checkpoint_to_shared_dir(
        top_n_per_group(families, family, ["applicants", "program_id"], listed + 1)
    )

    members = null_safe_join(
        busy, smallest.filter("place = 1"), PROGRAMME_KEY, "inner"
    ).select(*PERSON_KEY, "family")
    common = checkpoint_to_shared_dir(
        count_by(
            null_safe_join(busy, members, PERSON_KEY),
            [*PROGRAMME_KEY, "family"],
            "busy_shared",
        )
    )

    contenders = null_safe_join(
        common, smallest.selectExpr(*family, "program_id AS rival_id"), family
    )
    contenders = contenders.filter("program_id != rival_id").selectExpr(
        *PAIR_KEY, "0L AS shared"
    )
    pairs = (
        union_by_name([pairs, contenders])
        .groupBy(*PAIR_KEY)
        .agg(F.expr("sum(shared) AS shared"))
    )
    pairs = null_safe_join(
        pairs, families.selectExpr(*family, "program_id AS rival_id"), RIVAL_KEY
    )
    pairs = null_safe_join(pairs, common, [*PROGRAMME_KEY, "family"])
    return pairs.selectExpr(*PAIR_KEY, "shared + coalesce(busy_shared, 0) AS shared")
