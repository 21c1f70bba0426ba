"""DataFrame operators of the mirror: adapters, payloads, packing, offsets, deduplication."""
