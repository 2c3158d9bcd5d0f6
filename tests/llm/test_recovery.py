"""Multi-step operators return the same results after executor data loss."""

import pytest

from tests.llm.support import documents, random_text
from tests.llm.test_odd_tables import OPERATORS
from tests.support.compare import assert_same_table
from tests.support.frames import CLUSTER_LIKE_CONF
from tests.test_lost_executors import losing_the_executor
from tickerfold.session import settings


@pytest.mark.parametrize(
    "name", sorted(OPERATORS.keys() - {"byte_bpe", "token_counts"})
)
def test_results_unchanged_after_executor_loss(spark, name):
    # The email addresses are synthetic.
    texts = (
        f"{random_text(n % 40, 60)} user{n % 40}@mail.example\n{random_text(n % 90, 3)}"
        for n in range(500)
    )
    rows = (
        {"source": str(n % 7), "lang": str(n % 2), "text": text}
        for n, text in enumerate(texts)
    )
    docs = documents(spark, *rows).repartition(5)
    with settings(spark, CLUSTER_LIKE_CONF), losing_the_executor(spark):
        recovered = OPERATORS[name](docs).toArrow()
    assert_same_table(
        recovered, OPERATORS[name](docs).toArrow().to_pylist(), tolerance=1e-6
    )
