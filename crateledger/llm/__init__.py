"""Operations that turn collected text, pages and vectors into training data."""
