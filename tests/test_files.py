import pytest

from meterbill.sources.files import arrow_uri


@pytest.mark.parametrize(("uri", "expected"), [
    ("s3a://bucket/a:b", "s3://bucket/a:b"), ("hdfs://host:8020/x", "hdfs://host:8020/x"), ("file:/tmp/x", "file:///tmp/x"),
    ("file:///tmp/x", "file:///tmp/x"), ("/tmp/a:b", "/tmp/a:b"),
])
def test_arrow_uri(uri, expected):
    assert arrow_uri(uri) == expected
