import heapq
import itertools

from playlake.llm import chat


def least_cost(roles):
    """Cheapest repair by plain search over (turns taken, last role)."""
    queue, seen = [(0.0, 0, chat.START)], set()
    while queue:
        cost, taken, state = heapq.heappop(queue)
        if taken == len(roles) and state in (chat.START, chat.ASSISTANT):
            return cost
        if (taken, state) in seen:
            continue
        seen.add((taken, state))
        for new in chat.FOLLOWS[state]:
            heapq.heappush(queue, (cost + chat.INSERT, taken, new))  # an empty turn
        if taken < len(roles):
            for new in (chat.SYSTEM, chat.USER, chat.ASSISTANT):
                change = 0 if new == roles[taken] else chat.NAME if roles[taken] == chat.START else chat.RELABEL
                if new in chat.FOLLOWS[state]:
                    heapq.heappush(queue, (cost + change, taken + 1, new))
                if new == state:
                    heapq.heappush(queue, (cost + change + chat.MERGE, taken + 1, new))


def cost_of(roles, steps):
    cost = 0.0
    for role, (new, action, empty) in zip(roles, steps):
        cost += 0 if new == role else chat.NAME if role == chat.START else chat.RELABEL
        cost += chat.MERGE * action.endswith("merge") + chat.INSERT * len(empty)
    return cost + chat.ENDING[steps[-1][0]]


def test_repairs_are_cheapest():
    for length in range(1, 6):
        for roles in itertools.product(range(4), repeat=length):
            assert abs(cost_of(roles, chat.repair(list(roles))) - least_cost(roles)) < 1e-9, roles


def test_stretches_join_to_the_same_cost():
    for roles in itertools.product(range(4), repeat=6):
        parts = [roles[:2], roles[2:3], roles[3:]]
        border = chat.seams([(i, chat.stretch_costs(p)) for i, p in enumerate(parts)])
        steps = [s for i, p in enumerate(parts) for s in chat.repair(list(p), *border[i])]
        assert abs(cost_of(roles, steps) - least_cost(roles)) < 1e-9, roles


# Conversations made up for this test, with broken roles.
TURNS = [
    (1, 0, "system", "s"), (1, 1, "user", "q"), (1, 2, "assistant", "a"),
    (2, 0, "human", "q"), (2, 1, "user", "more"), (2, 2, "gpt", "a"), (2, 3, "user", "last"),
    (3, 0, "assistant", "a"), (3, None, None, None),
    (None, 0, "odd role", "x"),
]


def rendered(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.seq, r.piece)):
        out[r.conv_id] = out.get(r.conv_id, "") + r.rendered
    return out


def test_rendered_conversations(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = rendered(chat.repair_conversations(frame, "[{role}:{text}]"))
    assert got == {
        1: "[system:s][user:q][assistant:a]",
        2: "[user:q\nmore][assistant:a][user:last][assistant:]",
        3: "[user:a][assistant:]",
        None: "[user:x][assistant:]",
    }
    assert chat.repair_conversations(frame.limit(0)).count() == 0


def test_long_conversation_over_several_tasks(spark):
    roles = ["user", "assistant", "assistant", "user", "user", "system", None]
    rows = [(5, i, roles[i * i % 7], str(i)) for i in range(4000)] + [(6, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(8)
    result = chat.repair_conversations(frame, "[{role}:{text}]")
    got = result.collect()
    states = [chat.SPELLINGS.get(r[2], 0) for r in rows[:-1]]
    cost = sum(chat.INSERT * (r.action == "insert") + chat.MERGE * r.action.endswith("merge") for r in got if r.conv_id == 5)
    cost += sum(chat.RELABEL if states[r.turn] else chat.NAME for r in got if r.conv_id == 5 and "relabel" in r.action)
    assert abs(cost - least_cost(states)) < 1e-6
    assert rendered(result)[6] == "[user:x][assistant:]"
