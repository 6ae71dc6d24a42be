from quotabook.cli import main

main()
