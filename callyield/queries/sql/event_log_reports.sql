SELECT report, label, amount FROM report_figures WHERE origin = 'file'
