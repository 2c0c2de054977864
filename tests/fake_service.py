"""A fake HTTP session that returns scripted responses without network access."""

import sys
from types import SimpleNamespace

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_http_response(
    status: int = 200, body: str = "", **headers: str
) -> SimpleNamespace:
    http_headers = {name.replace("_", "-"): value for name, value in headers.items()}
    return SimpleNamespace(
        status_code=status,
        reason="scripted",
        content=body.encode(),
        headers=http_headers,
    )


class ScriptedSession:
    """Replay the responses for the first ``script`` key found in a request, in order, then repeat the last one."""

    def __init__(self, script: dict[str, list]):
        self.script = script
        self.calls: list[tuple[str, tuple]] = []

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False

    def get(self, url: str, timeout: tuple):
        responses = next(
            (responses for key, responses in self.script.items() if key in url),
            [make_http_response(404)],
        )
        response = responses[min(self.calls.count((url, timeout)), len(responses) - 1)]
        self.calls.append((url, timeout))
        if isinstance(response, Exception):
            raise response
        return response

    def post(self, url: str, data: bytes, headers: dict, timeout: tuple):
        assert headers["Content-Type"].startswith("text/xml")
        return self.get(f"POST {url} {data.decode()}", timeout)
