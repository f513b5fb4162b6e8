-- Expression: the standard normal probability above the absolute `z`, by a series or a continued fraction.
exp(-z * z / 2) / sqrt(2 * pi()) * CASE
    WHEN abs(z) < 2 THEN sqrt(pi() / 2) * exp(z * z / 2) - abs(z) * list_reduce(
        CAST(range(60, 0, -1) AS DOUBLE[]), lambda rest, k: 1 + rest * z * z / (2 * k + 1))
    ELSE 1 / list_reduce(CAST(range(400, 0, -1) AS DOUBLE[]), lambda rest, k: abs(z) + k / rest)
END
