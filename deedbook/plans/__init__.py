"""The load pipeline: from raw feed lines through staging and the dimensions to the fact tables."""
