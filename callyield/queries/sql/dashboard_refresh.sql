SELECT report, label, amount FROM report_figures WHERE origin = 'export' AND report <> 'host_rows'
