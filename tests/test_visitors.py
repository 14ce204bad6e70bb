"""Linked visitors equal a plain search over shared logins."""

import os
from collections import defaultdict

import pytest

from staywalk.operators import visitors
from staywalk.plans import standard


def plain_visitors(clients, pairs):
    """Each client with the smallest client, and the numbers of clients and users, that it can reach."""
    near = defaultdict(set)
    for client, user in pairs:
        near["client", client].add(("user", user))
        near["user", user].add(("client", client))
    found = {}
    for client in clients:
        reached, new = set(), {("client", client)}
        while new:
            reached |= new
            new = {other for node in new for other in near[node]} - reached
        own = [name for kind, name in reached if kind == "client"]
        found[client] = min(own), len(own), len(reached) - len(own)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_visitors_of_a_log(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    clients, pairs = set(), set()
    for visit in spark.read.parquet(f"{path}/web_sessions.parquet").select("clientId", "hits.customDimensions").collect():
        if visit.clientId is not None:
            clients.add(visit.clientId)
            values = [d["value"] for held in visit.customDimensions or [] for d in held or [] if d["index"] == 2]
            pairs |= {(visit.clientId, x) for x in values if x and x.strip(" ") and x not in ("NaN", "None", "Not Applicable")}
    rows = standard.link_visitors(spark, path).collect()
    assert len(rows) == len(clients) and pairs
    assert {r.client_id: tuple(r)[1:] for r in rows} == plain_visitors(clients, pairs)


def test_long_chains_and_shared_logins(spark):
    # Made-up ids: a chain of clients, one user on very many clients, and a client named like a user.
    pairs = [(f"{i:03d}", f"u{i + j}") for i in range(60) for j in (0, 1)] + [(f"x{i}", "office") for i in range(200)] + [("u3", "other")]
    clients = sorted({client for client, _ in pairs} | {"alone", " alone"})
    found = visitors.link_visitors(
        spark.createDataFrame([(x,) for x in clients], "client_id string"), spark.createDataFrame(pairs, "client_id string, user_id string")
    )
    assert {r.client_id: tuple(r)[1:] for r in found.collect()} == plain_visitors(clients, pairs)
