"""Operations on DataFrames of quotes, panels and series."""
