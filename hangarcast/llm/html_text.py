"""The main text of web pages, by classifying flat text blocks (Kohlschütter et al. 2010).

A decision tree judges each block by its word count and link density, those of its two neighbours,
and what the markup says about its place. Only the flattening runs in Python. Features, tree and
joining are expressions on the page's array of blocks, so nothing is shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hangarcast.llm.batches import make_text_udf
from hangarcast.llm.columns import bind, expand_struct
from hangarcast.llm.kernels.html_blocks import BLOCK_TYPE, extract_text_blocks
from hangarcast.llm.trees import Tree, fit_tree, tree_probability

FEATURES = (
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "furniture",
    "in_main_region",
    "beside_main_region",
)


def extract_page_blocks(html: Column | str) -> Column:
    """A page's blocks in order: structs of ``text`` and the ``FEATURES``. A null page has none."""
    arrow_type = to_arrow_type(DataType.fromDDL(f"array<{BLOCK_TYPE}>"))

    def flatten(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page or "") for page in pages.to_pylist()], arrow_type
        )

    return bind(make_text_udf(flatten, f"array<{BLOCK_TYPE}>")(html), _with_features)


def fit_block_tree(labelled_pages: DataFrame, max_labelled: int = 50_000) -> Tree:
    """Fit the tree on at most ``max_labelled`` blocks of pages with ``html`` and ``main_blocks``.

    ``main_blocks`` lists the texts, as in ``page_blocks``, of the blocks that are main text.
    """
    blocks = labelled_pages.select(
        "main_blocks", extract_page_blocks("html").alias("blocks")
    )
    examples = blocks.select("main_blocks", F.inline("blocks"))
    is_main = F.array_contains("main_blocks", F.col("text"))
    features = {name: F.col(name) for name in FEATURES}
    return fit_tree(
        examples, features, is_main, max_labelled, maxDepth=8, minInstancesPerNode=4
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``, the main blocks of ``html`` joined by spaces, and its length ``n_chars``.

    Character references are decoded, and white space within a block becomes one space. A page
    that is null or has no main block gives an empty text. Pages are read one by one and whole, so
    repeated rows and empty tables need no care. The new columns replace any of the same name.
    """

    def is_main(block: Column) -> Column:
        return tree_probability(tree, {name: block[name] for name in FEATURES}) >= 0.5

    def measured(text: Column) -> Column:
        return F.struct(
            text.alias("text"), F.length(text).cast("long").alias("n_chars")
        )

    main_text = F.array_join(
        F.filter(extract_page_blocks("html"), is_main)["text"], " "
    )
    return expand_struct(pages, bind(main_text, measured))


def _with_features(blocks: Column) -> Column:
    def describe(block: Column, number: Column, best_region: Column) -> Column:
        previous = F.get(blocks, number - 1)
        following = F.get(blocks, number + 1)
        in_main_region = _region(block) >= F.greatest(best_region, F.lit(1))
        own = ("text", "n_words", "link_density")
        return F.struct(
            *(block[name].alias(name) for name in own),
            F.zeroifnull(previous["n_words"]).alias("previous_words"),
            F.zeroifnull(previous["link_density"]).alias("previous_link_density"),
            F.zeroifnull(following["n_words"]).alias("next_words"),
            F.zeroifnull(following["link_density"]).alias("next_link_density"),
            block["heading"].cast("int").alias("heading"),
            block["furniture"].cast("int").alias("furniture"),
            in_main_region.cast("int").alias("in_main_region"),
            (_region(block) < best_region).cast("int").alias("beside_main_region"),
        )

    return bind(
        F.array_max(F.transform(blocks, _region)),
        lambda best: F.transform(
            blocks, lambda block, number: describe(block, number, best)
        ),
    )


def _region(block: Column) -> Column:
    return F.when(block["furniture"], 0).otherwise(block["region"])
