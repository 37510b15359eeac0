"""Select a page's important nodes using statistics from its site style tree."""

from collections import defaultdict

# Weight of a node's subtree in its importance, applied once per additional style of the node.
_ATTENUATION = 0.9
# Importance multiplier for boilerplate and for text outside the main content subtree.
_BOILERPLATE_PRIOR = 0.25
# Share of a page's important text that a subtree needs to count as main content, with and without
# markup declaring it as such.
_DECLARED_SHARE, _UNDECLARED_SHARE = 1 / 4, 1 / 2

_TABLE_TAGS = ("table", "thead", "tbody", "tfoot", "tr", "td", "th")


def select_important_nodes(nodes: list[dict], threshold: float) -> list[int]:
    """Given one page's style tree rows, return the keys of the nodes whose own text is kept.

    Composite importance is aggregated bottom-up. Plain paragraphs, headings and lists then inherit
    their container's importance, or are always kept if it is the main container. This avoids
    removing a sentence just because many articles happen to contain it.
    """
    nodes = sorted(nodes, key=lambda node: (node["depth"], node["node"]))
    composite = _composite_importance(nodes)
    main_node, *related = _select_main_content_nodes(
        [node for node in nodes if not node["furniture"]]
    )
    main_keys = _collect_subtree_keys(
        nodes, [main_node, *(n for n in related if composite[n["node"]] >= threshold)]
    )

    selected_keys = []
    inherited = defaultdict(
        float, {main_node["node"]: 1.0} if main_node["depth"] else {}
    )
    for node in nodes:
        key, parent = node["node"], node["parent"]
        is_plain = node["prose"] and node["label"].isalnum() and node["depth"] > 1
        if is_plain or (node["label"] in _TABLE_TAGS and inherited[parent] == 1):
            inherited[key] = max(inherited[parent], composite[parent])
        prior = _BOILERPLATE_PRIOR if node["furniture"] or key not in main_keys else 1.0
        could_be_menu = node["label"] == "li" or inherited[key] < 1
        inherited_score = inherited[key] * (node["unlinked"] if could_be_menu else 1.0)
        if (
            node["speaks"]
            and prior * max(composite[key], node["content"], inherited_score)
            >= threshold
        ):
            selected_keys.append(key)
    return selected_keys


def _composite_importance(nodes: list[dict]) -> dict[int, float]:
    """Blend each node's presentation score with its subtree's length-weighted importance."""
    chars = defaultdict(float)
    weighted_sums = defaultdict(float)
    composite = {}
    for node in reversed(nodes):
        key = node["node"]
        subtree_weight = _ATTENUATION ** (node["styles"] - 1)
        chars[key] += node["chars"]
        subtree_score = (weighted_sums[key] + node["chars"] * node["content"]) / max(
            chars[key], 1
        )
        composite[key] = (1 - subtree_weight) * node[
            "presentation"
        ] + subtree_weight * subtree_score
        if not node["furniture"]:
            chars[node["parent"]] += chars[key]
            weighted_sums[node["parent"]] += chars[key] * composite[key]
    return composite


def _collect_subtree_keys(nodes: list[dict], roots: list[dict]) -> set[int]:
    """Return the keys of ``roots`` and all their descendants."""
    keys = {node["node"] for node in roots}
    for node in nodes:
        if node["parent"] in keys:
            keys.add(node["node"])
    return keys


def _select_main_content_nodes(nodes: list[dict]) -> list[dict]:
    """Return the main content container, then related nodes. Fall back to the page root."""
    subtree_scores, prose_scores, title_keys = (
        defaultdict(float),
        defaultdict(float),
        set(),
    )
    for node in reversed(nodes):
        key, parent = node["node"], node["parent"]
        own_score = node["speaks"] * node["content"] * node["chars"] / node["pages"]
        subtree_scores[key] += own_score
        prose_scores[key] += own_score
        subtree_scores[parent] += subtree_scores[key]
        prose_scores[parent] += prose_scores[key] * node["prose"]
        if key in title_keys or (own_score and node["label"].split()[0] == "h1"):
            title_keys |= {key, parent}

    def with_siblings(
        main_node: dict, *labels: str, include_prose: bool = False
    ) -> list[dict]:
        siblings = (node for node in nodes if node["parent"] == main_node["parent"])
        return [
            main_node,
            *(
                n
                for n in siblings
                if n["label"] in labels or (include_prose and n["prose"])
            ),
        ]

    declared = [node for node in nodes if node["main"] and subtree_scores[node["node"]]]
    min_score = _DECLARED_SHARE * subtree_scores[None]
    if candidates := [
        n
        for n in declared
        if n["node"] in title_keys or subtree_scores[n["node"]] >= min_score
    ]:
        main_node = max(
            candidates,
            key=lambda n: (n["label"].startswith("article"), subtree_scores[n["node"]]),
        )
        return with_siblings(main_node, main_node["label"], "h1")

    containers = {node["node"]: node for node in nodes if not node["prose"]}
    main_node = containers[max(containers, key=prose_scores.get)]
    if (
        not main_node["depth"]
        or prose_scores[main_node["node"]] <= _UNDECLARED_SHARE * subtree_scores[None]
    ):
        return nodes[:1]
    if not title_keys or main_node["node"] in title_keys:
        return (
            with_siblings(main_node, main_node["label"], include_prose=not title_keys)
            + declared
        )
    # The article starts at its title, so use the lowest common ancestor of the title and the body.
    title_containers = (
        node for key, node in reversed(containers.items()) if key in title_keys
    )
    return [
        next(
            node
            for node in title_containers
            if main_node["node"] in _collect_subtree_keys(nodes, [node])
        ),
        *declared,
    ]
