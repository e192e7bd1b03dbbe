import pytest

from lapsewatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="lapsewatch-tests")
