"""Operations for preparing language-model training data: scoring, filtering,
de-duplication, mixing, packing and token output of documents, with text
extraction from web pages, URL filtering, chat rendering and vector search."""
