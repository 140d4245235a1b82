"""Build the lexicon table from a published sentiment word list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, lower

from shockframe.operators.sentiment import DAMPING, NEGATION
from shockframe.sources.feeds import LEXICON
from shockframe.workspace import create_small_df

# Standard English modifiers for lexicon-based sentiment analysis, which published word lists omit.
BOOSTERS = """
    absolutely amazingly awfully completely considerably decidedly deeply enormously entirely especially
    exceptionally extremely fabulously fully greatly highly hugely incredibly intensely majorly more most
    particularly purely quite really remarkably so substantially thoroughly totally tremendously
    unbelievably unusually utterly very
""".split()
DAMPENERS = "almost barely hardly less little marginally occasionally partly scarcely slightly somewhat".split()
NEGATORS = "cannot despite neither never none nope nor not nothing nowhere rarely seldom without".split()
CONTRACTED_NEGATORS = """
    ain't aren't can't couldn't daren't didn't doesn't don't hadn't hasn't haven't isn't mightn't mustn't
    needn't oughtn't shan't shouldn't wasn't weren't won't wouldn't
""".split()


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from a TSV file whose first two columns are word and weight, and add the standard modifiers.

    Words are deduplicated case-insensitively by averaging their weights.
    """
    raw_df = spark.read.csv(
        path, "token string, weight double", sep="\t", quote=""
    ).dropna()
    words_df = raw_df.groupBy(lower("token").alias("token")).agg(
        lit("word").alias("kind"), avg("weight")
    )
    negators = [
        *NEGATORS,
        *CONTRACTED_NEGATORS,
        *(word.replace("'", "") for word in CONTRACTED_NEGATORS),
    ]
    modifiers = [
        *((word, "booster", -DAMPING) for word in BOOSTERS),
        *((word, "booster", DAMPING) for word in DAMPENERS),
        *((word, "negator", NEGATION) for word in negators),
    ]
    return (
        create_small_df(spark, modifiers, LEXICON.ddl)
        .join(words_df, "token", "left_anti")
        .union(words_df)
    )
