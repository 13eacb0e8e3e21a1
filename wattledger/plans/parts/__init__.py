"""Plant parts: the groupings of a plant's generators that a financial filing might describe."""
