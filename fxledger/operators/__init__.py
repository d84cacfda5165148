"""DataFrame operators of the technical and business layers."""
