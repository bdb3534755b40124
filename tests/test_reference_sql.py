"""Every report that has a reference SQL statement must match it on sf0.01."""

import importlib
import os
import pkgutil

import pytest

import rakbuku.plans as plans
import rakbuku.streaming as streaming
from rakbuku.plans import reference_sql, reference_sql_names
from tests.compare import assert_same, duck


def _job(name):
    for pkg in (plans, streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            fn = getattr(mod, name, None)
            if callable(fn):
                return fn
    raise LookupError(name)


_CONNECTIONS = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if data_dir not in _CONNECTIONS:
        _CONNECTIONS[data_dir] = duck(data_dir)
    df = _job(name)(spark, data_dir)
    assert_same(df, _CONNECTIONS[data_dir], reference_sql(name))
