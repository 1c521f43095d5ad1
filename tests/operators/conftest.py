import pytest

from tonewright.operators.models.catalog import CLASSIFIERS, CountBasedFit
from tonewright.operators.models.naive_bayes import fit_naive_bayes
from tonewright.shipping import ship_library


@pytest.fixture(scope="session", autouse=True)
def shipped(spark) -> None:
    """Ship the library up front so its archive stays in the shared directory all session, regardless of test order."""
    ship_library(spark)


@pytest.fixture
def trained(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Stub every classifier with naive Bayes and return a list that records the name of each one trained."""
    trained_names = []

    def make_stub(name: str) -> CountBasedFit:
        def fit(feature_space):
            trained_names.append(name)
            return fit_naive_bayes(feature_space)

        return CountBasedFit(fit)

    for name in list(CLASSIFIERS):
        monkeypatch.setitem(CLASSIFIERS, name, make_stub(name))
    return trained_names
