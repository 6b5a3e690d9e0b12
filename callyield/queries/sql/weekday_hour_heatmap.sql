-- 2023-12-31 is a Sunday.
PIVOT (
    SELECT dayname(DATE '2023-12-31' + d::INT) AS day_of_week, d::INT AS day_no,
           strftime(start_ts, 'h%H') AS heading, booking_id
    FROM range(1, 8) days(d)
    LEFT JOIN logged ON isodow(start_ts) = d
)
ON heading IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING count(DISTINCT booking_id)
GROUP BY day_of_week, day_no
