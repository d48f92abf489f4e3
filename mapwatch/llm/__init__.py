"""Operations for preparing training text: tokens, filters, near-duplicates, mixing and search."""
