-- The periods that cover any time, with infinity as the end of an open one.
-- uses: operating_periods
SELECT *, coalesce(period_finish, 'infinity') AS period_end FROM operating_periods WHERE period_start < period_end
