-- The two-sided normal tail of z, from the power series of the error function.
CASE WHEN abs(z) > 8.5 THEN 0 ELSE greatest(0, 1 - sqrt(2 / pi()) * exp(-z * z / 2) * list_sum(
    [pow(abs(z), 2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2)) FOR k IN range(150)]
)) END
