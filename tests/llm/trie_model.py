"""Brute-force reference implementation of the prefix trie, stored as a dictionary of all prefixes."""

from collections import Counter, defaultdict


def group_conversations(turn_rows):
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turn_rows
    ]
    conversations = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted(normalized_rows):
        conversations[conv_id] += ((role, text),)
    return dict(conversations)


def build_trie_nodes(conversations):
    """Map each prefix to its node statistics.

    Each value holds the minimum conversation ID, depth, parent's minimum conversation ID, conversation count,
    child count, leaf count, and characters saved by prefix sharing in the subtree.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_chars = Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            saved_chars[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_chars[prefix[:-1]] += saved_chars[prefix]
    return {
        p: (
            min(ids),
            len(p),
            min(ids_by_prefix[p[:-1]]) if p else None,
            len(ids),
            child_counts[p],
            leaf_counts[p],
            saved_chars[p],
        )
        for p, ids in ids_by_prefix.items()
    }
