"""Operations of a training-data pipeline over document, embedding and chat tables."""
