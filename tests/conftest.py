import pytest

from trisketch.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, shuffle_partitions=8, app_name="trisketch-tests")
    yield session
    session.stop()
