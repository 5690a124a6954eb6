"""Purchase pattern mining: what is bought together, by whom, and in what sequence."""

from tillmart.mining.baskets import frequent_sku_sets, sku_families, sku_pair_affinity
from tillmart.mining.cards import linked_card_groups
from tillmart.mining.journeys import next_purchase_centrality
from tillmart.mining.reach import widest_reach_skus

__all__ = [
    "frequent_sku_sets",
    "linked_card_groups",
    "next_purchase_centrality",
    "sku_families",
    "sku_pair_affinity",
    "widest_reach_skus",
]
